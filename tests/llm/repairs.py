"""In-memory reference for conversation repair, using a memoized backward search over full audits."""

import hashlib
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

ROLE_NAMES = {"u": "user", "a": "assistant"}
# Valid role transitions, keyed by the previous role's initial ("" at the start).
ALLOWED_NEXT_ROLES = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}


def find_faults(rows):
    """Return the first matching fault for each (role, text) row, or None if it has none."""
    faults = []
    for index, (_, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif rows[index] in rows[:index]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def find_best_repair(rows, faults):
    """Return the cost, audit string and messages of the minimum-cost repair."""

    @cache
    def repair_suffix(index, prev_role, insertions):
        def prepend_edit(cost, edit, message, *next_state):
            suffix = repair_suffix(*next_state)
            return cost + suffix[0], edit + suffix[1], message + suffix[2]

        candidates = [(float("inf"), "", ())]
        if index == len(rows) and prev_role in ("", "a"):
            candidates.append((0, "", ()))
        for next_role in ALLOWED_NEXT_ROLES[prev_role]:
            if next_role in ROLE_NAMES and insertions < 3:
                inserted = ((ROLE_NAMES[next_role], ""),)
                candidates.append(
                    prepend_edit(3, "I", inserted, index, next_role, insertions + 1)
                )
            if index < len(rows) and faults[index] in (None, "truncated"):
                (role, text), penalty = rows[index], 3 * bool(faults[index])
                if role[:1] == next_role:
                    candidates.append(
                        prepend_edit(
                            penalty, "K", (rows[index],), index + 1, next_role, 0
                        )
                    )
                if next_role in ROLE_NAMES:
                    relabeled = ((ROLE_NAMES[next_role], text),)
                    candidates.append(
                        prepend_edit(
                            3 + penalty, "R", relabeled, index + 1, next_role, 0
                        )
                    )
        if index < len(rows):
            candidates.append(prepend_edit(4, "D", (), index + 1, prev_role, 0))
        return min(candidates)

    for index in reversed(range(len(rows))):
        repair_suffix(index, "", 0)
    return repair_suffix(0, "", 0)


def expected_report(turns, conv_ids=()):
    """Yield the expected report row for each conversation in ``turns`` or ``conv_ids``."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, *content in turns:
        filled = [" " if value is None else value for value in content]
        conversations[conv_id].append((turn is not None, turn, *filled))
    for conv_id, conv_turns in conversations.items():
        conv_turns.sort()
        turn_numbers = {turn for has_number, turn, _, _ in conv_turns if has_number}
        rows = [row[2:] for row in conv_turns]
        faults = find_faults(rows)
        cost, audit, messages = find_best_repair(rows, faults)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in messages))
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest(),
        )
