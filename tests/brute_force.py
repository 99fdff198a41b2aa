"""Single-machine reference implementations used to verify the distributed algorithms."""

import unicodedata


def fold_case_and_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if unicodedata.category(c)[0] != "M").lower()


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        curr_row = [i]
        for j, right_char in enumerate(right, 1):
            substitution_cost = prev_row[j - 1] + (left_char != right_char)
            curr_row.append(min(substitution_cost, prev_row[j] + 1, curr_row[-1] + 1))
        prev_row = curr_row
    return prev_row[-1]


def greedy_max_coverage(memberships, max_sets: int) -> list[tuple]:
    sets: dict = {}
    for name, member in memberships:
        sets.setdefault(name, set()).add(member)
    covered, selected = set(), []
    while sets and len(selected) < max_sets:
        name = min(sets, key=lambda name: (-len(sets[name] - covered), name))
        if not sets[name] - covered:
            break
        selected.append((name, len(sets[name] - covered)))
        covered |= sets[name]
    return selected
