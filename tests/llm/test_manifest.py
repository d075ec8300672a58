"""The Merkle manifest against one built whole in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest

from shelfcast.llm.manifest import build_manifest, proof_digest

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def whole_tree(nodes):
    """The root, and for each node its siblings by level."""
    ways, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, at in zip(ways, spots):
            first = at - at % 3
            way.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 3])))
        spots = [at // 3 for at in spots]
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def expected(rows):
    """Per (doc_id, source): leaf, subroot, root, proof and the root that follows from the received text."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]), leaf(r[0], r[1], r[3]))):
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: whole_tree([leaf(*r[:3]) for r in by_source[s]]) for s in names}
    root, upper = whole_tree([trees[s][0] for s in names])
    found = []
    for source, above in zip(names, upper):
        for row, way in zip(by_source[source], trees[source][1]):
            folded = leaf(row[0], row[1], row[3])
            for before, after in way + above:
                folded = digest(before, folded, after)
            proof = [x for pair in way + above for x in pair]
            found.append((row[0], leaf(*row[:3]), trees[source][0], root, digest(*proof), folded))
    return sorted(found, key=repr)


def built(spark, rows, levels=7):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, received string, tree long, size string")
    found = build_manifest(df, "doc_id", "source", COLUMNS, {"text": "received"}, levels)
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(), "received_root", "copied").collect()


@pytest.mark.parametrize("levels", [1, 7])
def test_equals_a_tree_built_in_memory(spark, levels):
    """Made-up records: null and repeated ids, null and empty texts, one long text, a source with one record."""
    rows = [(i, "ab"[i % 7 == 0], f"line {i}\nend", f"line {i}{'' if i % 3 else chr(10)}end", i, "x") for i in range(40)]
    rows += [(None, "a", "no id", "no id", 0, None), (5, "a", "again", "again", 0, None), (5, "a", "again", "again", 0, None)]
    rows += [(50, None, None, None, 0, None), (51, None, "", None, 0, None), (52, "é", "long " * 200_000, "long", 0, None)]
    found = built(spark, rows, levels)
    assert sorted([tuple(r[:6]) for r in found], key=repr) == expected(rows)
    for row in found:
        changed = row["received_root"] != row["root"]
        assert (row["copied"] is not None) == changed
        assert not changed or row["copied"][-1] == row["received_root"]


def test_few_records(spark):
    one = [(1, "a", "text", "text", 0, None)]
    assert [tuple(r[:6]) for r in built(spark, one)] == expected(one)
    assert built(spark, one)[0]["root"] == leaf(1, "a", "text")
    assert built(spark, []) == []
