"""The openings of conversations worked out one by one in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

ASCII_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Result rows for whole conversations: lists of role and text by id."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for opening, ids in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        children = [o for o in below if len(o) == len(opening) + 1]
        leaves = [o for o in below if not any(len(p) == len(o) + 1 and p[: len(o)] == o for p in below)]
        saved = sum((len(members[o]) - 1) * len(ASCII_WORD.findall(o[-1][1])) for o in below if o)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(ids), len(opening), parent, len(ids), len(children), len(leaves), saved, digest))
    return sorted(rows, key=repr)
