"""DataFrame-to-DataFrame transformations.

None of them modifies a stored table. Many trigger Spark jobs eagerly, either to measure the size
of one side of a join or to checkpoint a result that is read more than once.
"""
