"""The dataset manifest, the trie of conversations and quality scores against plain versions."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenstat.llm import manifest, quality, turn_trie
from lumenstat.llm.words import Words, run_hashes


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_hand(nodes, fan):
    """Top node, and for each leaf the nodes to the left and right of its way up."""
    at, ways = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % fan
            ways[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + fan])))
            at[i] = place // fan
        nodes = [sha(*nodes[i:i + fan]) for i in range(0, len(nodes), fan)]
    return nodes[0], ways


def manifest_by_hand(rows, fan):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        texts = [None if v is None else str(v) for v in row]
        groups[row[1]].append((row[0], sha(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree_by_hand([leaf for _, leaf in groups[g]], fan) for g in names]
    root, upper = tree_by_hand([top for top, _ in trees], fan)
    return {key: (leaf, top, root, way + above)
            for g, (top, ways), above in zip(names, trees, upper, strict=True)
            for (key, leaf), way in zip(groups[g], ways, strict=True)}


@pytest.mark.parametrize("fan", [2, 3, 16])
def test_manifest_equals_a_plain_tree(spark, stage_for, odd_texts, fan):
    sources = ["", None, "b", "B", "é", "a"]
    rows = [(i, "hot" if i % 3 else sources[i % 6], None if i % 7 == 0 else "en", None if i % 5 == 0 else i, odd_texts[i % len(odd_texts)][:900] if odd_texts[i % len(odd_texts)] else None)
            for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({"node": F.lit("x"), "tree": F.lit(1), "path": F.lit(2)})      # names that the operator uses itself
    found = {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in
             manifest.prove(docs.repartition(5), stage_for(), fan=fan).collect()}
    assert found == manifest_by_hand(rows, fan)


def test_manifest_tells_changed_rows(spark, stage_for):
    docs = spark.createDataFrame([(i, "s", "en", 1, "Text") for i in range(20)], "doc_id long, source string, lang string, n_chars long, text string")
    seen = [F.when(F.col("doc_id") == 7, "text").otherwise(F.col("text")) if c == "text" else F.col(c) for c in manifest.COLUMNS]
    proofs = manifest.prove(docs, stage_for(), carry={"seen": manifest.row_digest(seen)})
    good = proofs.select("doc_id", (manifest.fold(F.col("seen"), F.col("path")) == F.col("root")).alias("same")).collect()
    assert {r.doc_id for r in good if not r.same} == {7}


def test_manifest_of_repeated_and_no_rows(spark, stage_for):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert manifest.prove(spark.createDataFrame([], schema), stage_for()).count() == 0
    rows = manifest.prove(spark.createDataFrame([(None, None, None, None, None)] * 3, schema), stage_for()).collect()
    assert len(rows) == 3 and len({r.root for r in rows}) == 1 and len({r.leaf for r in rows}) == 1


def trie_by_hand(convs):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[tuple(convs[conv][:depth])].append(conv)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    for opening, those in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(those) - 1) * (len(opening[-1][1]) if opening else 0)
    return sorted((those[0], len(o), members[o[:-1]][0] if o else None, len(those), children[o], leaves[o], saved[o],
                   sha(",".join(str(c) for c in those if len(convs[c]) == len(o)))) for o, those in members.items())


@pytest.mark.parametrize("shard", [2, 5, 2048])
def test_trie_equals_plain_counts(spark, stage_for, shard):
    """Made-up chat turns; small shards make most openings meet across shards."""
    draw = np.random.default_rng(3)
    convs = {int(c): [(str(draw.choice(["user", "bot", ""])), str(draw.choice(["hi", "", "é你", "ok " * 9])))
                      for _ in range(draw.integers(0, 5))] for c in draw.permutation(60)[:40] * 10}
    convs[700] = convs[710] = [("user", "long")] * 300                      # deeper than Python recurses by default
    rows = [(c, None if t == 0 else t, *turn, "x") for c, turns in convs.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = sorted((tuple(r) for r in turn_trie.prefix_trie(turns, stage_for(), ids, shard).collect()),
                 key=lambda r: tuple(-1 if v is None else v for v in r))
    assert got == sorted(trie_by_hand(convs), key=lambda r: tuple(-1 if v is None else v for v in r))


def test_trie_of_nulls_and_no_rows(spark, stage_for):
    schema = "conv_id long, turn long, role string, text string"
    assert turn_trie.prefix_trie(spark.createDataFrame([], schema), stage_for()).count() == 0
    rows = turn_trie.prefix_trie(spark.createDataFrame([(1, None, None, None), (2, 0, "", ""), (None, 1, "a", "b")], schema), stage_for()).collect()
    assert [tuple(r)[:7] for r in sorted(rows, key=lambda r: r.depth)] == [(1, 0, None, 2, 1, 1, 0), (1, 1, 1, 2, 0, 1, 0)]


def test_quality_on_held_out_documents(spark, stage_for, make_docs, text, odd_texts):
    """Made-up junk has signs behind its words; no single word tells the classes apart."""
    texts = [text(i, 40 + i % 50) for i in range(300)]
    texts = [t.replace(" ", "## ") if i % 3 == 0 else t for i, t in enumerate(texts)]
    docs = make_docs([*texts, *odd_texts])
    labels = spark.createDataFrame([(i + 1, int(i % 3 > 0)) for i in range(300)] + [(5000, 1), (301, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.predict(docs, labels, stage_for()).collect()}
    assert len(rows) == len(texts) + len(odd_texts) and all(0 <= r.score <= 1 for r in rows.values())
    tested = [r for i, r in rows.items() if r.held_out and i <= 300]
    assert len(tested) > 30 and sum(r.predicted == int((r.doc_id - 1) % 3 > 0) for r in tested) >= 0.95 * len(tested)
    assert len({rows[301 + odd_texts.index(t)].score for t in (None, "", " \t\n")}) == 1


def test_quality_without_labels_or_rows(spark, stage_for, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.predict(make_docs(["a b"]), labels, stage_for()).collect()] == [0.5]
    assert quality.predict(make_docs(["a"]).limit(0), labels, stage_for()).count() == 0


def test_regular_patterns_have_different_hashes():
    """Two sequences that complement each other cancel out in plain polynomial hashes."""
    a, b = [0], [1]
    while len(a) < 4096:
        a, b = a + b, b + a
    letters = [bytes(97 + x for x in s) for s in (a, b)]
    assert len(set(Words(letters).hashes)) == 2
    spaced = Words([b" ".join(bytes([x]) for x in s) for s in letters])
    assert len({int(run_hashes(part, 4096)[0]) for part in (spaced.hashes[:4096], spaced.hashes[4096:])}) == 2
