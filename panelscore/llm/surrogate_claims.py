"""Collision-free assignment of surrogates to the entities in a corpus.

Entities claim surrogates in rounds. A claim is rejected if it collides with a real entity, a
previously assigned surrogate or the claim of an entity that sorts earlier. The first rounds use
keyed random draws and resolve nearly all entities. The rest have a shape (value format) that is
nearly exhausted, so they are allocated its unused values, found by scanning a keyed permutation of
the shape. A shape is widened only for entities that are still unassigned after a full scan.

Entities and claims are identified by keyed digests, so no real value is needed or stored.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from panelscore.llm import surrogates
from panelscore.operators.joins import join_lookup
from panelscore.operators.ranking import with_position
from panelscore.sources.scratch import materialize_to_parquet

_DRAWS = 4
# Initial number of candidates scanned per pending entity, and its growth factor on each retry.
_WALK_GROWTH = 8
_VALUES_PER_BLOCK = 4096
_CLAIM_SCHEMA = "surrogate string, claim binary"
_SHAPE_COLUMNS = ["kind", "model", "extra"]


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign each ``entity`` a ``surrogate``, given its ``kind`` and initial proposal (``model``).

    Surrogates are unique within a kind. They also differ from every real value, except for listed
    given names and birth dates, which are permuted among themselves.
    """

    def draw_claims(entities: DataFrame, attempt: int) -> DataFrame:
        draw_udf = _row_function(
            partial(surrogates.drawn_claim, key, attempt), _CLAIM_SCHEMA
        )
        return _with_fields(entities, draw_udf("kind", "model", "entity"))

    entities = materialize_to_parquet(
        draw_claims(mentions.select("kind", "entity", "model").distinct(), 0)
    )
    is_cycled = F.col("kind").isin(*surrogates.CYCLED_KINDS)
    assignments = [entities.filter(is_cycled).select("entity", "surrogate", "claim")]
    reserved = entities.select(F.col("entity").alias("claim")).union(
        assignments[0].select("claim")
    )
    claims = entities.filter(~is_cycled)
    pending = claims.selectExpr(
        "entity", "kind", "model", "0 as extra", f"{_WALK_GROWTH}L as span"
    )
    for attempt in count(1):
        assignments.append(
            accepted := materialize_to_parquet(_resolve_claims(claims, reserved))
        )
        reserved = reserved.union(accepted.select("claim"))
        pending = materialize_to_parquet(pending.join(accepted, "entity", "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments).drop("claim")
        if attempt < _DRAWS:
            claims = draw_claims(pending, attempt)
        else:
            claims, pending = _allocate_free_values(pending, reserved, key)


def _resolve_claims(claims: DataFrame, reserved: DataFrame) -> DataFrame:
    return (
        claims.unionByName(reserved, allowMissingColumns=True)
        .groupBy("claim")
        .agg(F.min(F.struct("entity", "surrogate")).alias("first"))
        # Reserved values have a null entity, so they sort before any competing claim.
        .filter("first.entity is not null")
        .select("first.*", "claim")
    )


def _allocate_free_values(
    pending: DataFrame, reserved: DataFrame, key: bytes
) -> tuple[DataFrame, DataFrame]:
    """Return claims on unused values of each shape, and the pending entities' next retry state."""
    shape_udf = _row_function(
        partial(surrogates.shape_of, key), "shape binary, capacity long"
    )
    entities = materialize_to_parquet(_with_fields(pending, shape_udf(*_SHAPE_COLUMNS)))
    scan_size = F.least(F.sum("span"), F.col("capacity")).alias("tried")
    shapes = materialize_to_parquet(
        entities.groupBy("shape", "capacity").agg(
            F.min(F.struct(*_SHAPE_COLUMNS)).alias("form"), scan_size
        )
    )

    last_step = F.col("tried") - 1
    claim_udf = _row_function(partial(surrogates.walked_claim, key), _CLAIM_SCHEMA)
    block_end = F.least(F.col("first") + (_VALUES_PER_BLOCK - 1), last_step)
    steps = (
        shapes.withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), last_step, F.lit(_VALUES_PER_BLOCK))),
        )
        .repartition("shape", "first")
        .select(
            "shape", "form.*", F.explode(F.sequence("first", block_end)).alias("step")
        )
    )
    candidates = _with_fields(steps, claim_udf(*_SHAPE_COLUMNS, "step")).select(
        "shape", "surrogate", "claim"
    )
    unused = materialize_to_parquet(
        candidates.join(reserved, "claim", "left_anti").distinct()
    )
    ranked = with_position(entities, ["shape"], ["entity"]).drop("group_size")
    paired = ranked.join(
        with_position(unused, ["shape"], ["claim"]), ["shape", "position"], "left"
    )
    paired = join_lookup(
        materialize_to_parquet(paired), shapes.select("shape", "tried"), ["shape"]
    )

    is_exhausted = F.col("claim").isNull() & (F.col("tried") == F.col("capacity"))
    span = F.when(is_exhausted, 1).otherwise(F.col("span")) * _WALK_GROWTH
    retries = paired.withColumns(
        {"extra": F.col("extra") + is_exhausted.cast("int"), "span": span}
    )
    return paired.filter("claim is not null"), retries.select(pending.columns)


def _row_function(func: Callable[..., tuple], schema: str) -> Callable[..., Column]:
    return_type = to_arrow_type(StructType.fromDDL(schema))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), return_type
        )

    return F.arrow_udf(apply, schema)


def _with_fields(df: DataFrame, struct: Column) -> DataFrame:
    return df.withColumn("_fields", struct).select(*df.columns, "_fields.*")
