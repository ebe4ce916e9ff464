"""The tree over a dataset's rows, built in plain Python."""

from __future__ import annotations

import hashlib

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of the leaves and, for each, the other children of each node on its path."""
    beside, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, place in enumerate(at):
            run = place // 8 * 8
            beside[leaf] += [d for i, d in enumerate(level[run : run + 8], run) if i != place]
            at[leaf] = place // 8
        level = [H(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], beside


def manifest_rows(rows: list[tuple], group: int = 1) -> list[tuple]:
    """Id, leaf, subroot, root and joined proof of each row, whose first value is its id."""
    groups: dict[str | None, list] = {}
    for row in rows:
        groups.setdefault(row[group], []).append((row[0], H(*map(written, row))))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {name: tree([leaf for _, leaf in sorted(groups[name])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    result = []
    for name, upper in zip(names, above):
        subroot, beside = trees[name]
        result += [(doc_id, leaf, subroot, root, "".join(own + upper)) for (doc_id, leaf), own in zip(sorted(groups[name]), beside)]
    return sorted(result)
