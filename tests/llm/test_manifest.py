"""The Merkle manifest against a plain recomputation of every tree and path. Rows are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from starmart.llm.manifest import verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received_text string, path string, tree int, digest string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(fields) -> str:
    return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree_of(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node the digests left and right of its path, from below."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for path, i in zip(paths, above):
            run = runs[i // 16]
            path.append(("".join(run[:i % 16]), "".join(run[i % 16 + 1:])))
        nodes, above = [sha(*run) for run in runs], [i // 16 for i in above]
    return nodes[0], paths


def expected(rows) -> list[tuple]:
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[1]].append((r[0] is not None, r[0] or 0, leaf_of(r[:5]), leaf_of((*r[:4], r[5])), r[0]))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([leaf[2] for leaf in sorted(by_source[s], key=lambda x: x[:3])]) for s in order}
    root, upper = tree_of([trees[s][0] for s in order])
    found = []
    for s, above in zip(order, upper):
        for (_, _, leaf, received, doc_id), path in zip(sorted(by_source[s], key=lambda x: x[:3]), trees[s][1]):
            folded = received
            for left, right in path + above:
                folded = sha(left, folded, right)
            found.append((doc_id, leaf, trees[s][0], root, sha(*(x for pair in path + above for x in pair)), folded, folded == root))
    return sorted(found, key=repr)


def rows_of(sizes):
    made = []
    for source, n in sizes.items():
        for i in range(n):
            text = None if i % 7 == 3 else f"Text {i} é" * (i % 4)
            made.append((i * 3 % 1009, source, "en" if i % 2 else None, i if i % 5 else None, text, text and (text.lower() if i % 5 == 0 else text),
                         "x", 1, "x"))
    return made


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "": 16, "b": 300, "é": 1, "B": 2}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_paths_equal_a_plain_recomputation(spark, sizes):
    rows = rows_of(sizes)
    found = verify_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows)


def test_rows_without_ids_repeated_rows_and_long_texts(spark):
    rows = [(None, None, None, None, None, None), (None, "a", None, 1, "x", "x"), *[(1, "a", "en", 1, "same", "same")] * 40,
            (1, "a", "en", 1, "other", "Other"), (2, "a", "en", 2, "long " * 200_000, "long " * 200_000)]
    rows = [(*r, "x", 1, "x") for r in rows]
    found = verify_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows)
    assert sum(not r.verified for r in found) == 1


def test_an_empty_table_has_no_leaves(spark):
    assert verify_documents(spark.createDataFrame([], SCHEMA)).collect() == []
