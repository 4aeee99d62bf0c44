"""Document operators against plain Python versions on small rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from lumenstat.llm import exact_dedup, minhash_dedup, packing, piece_codec, sharding, substring_dedup, suffix_dedup
from lumenstat.llm.repeats import digests

SPACE = r"[\x20\x09-\x0D]"


def words_of(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return [w for w in re.split(SPACE, text) if w]


def test_exact_groups(make_docs, stage_for, odd_texts):
    rows = {r.doc_id: r for r in exact_dedup.deduplicate(make_docs([*odd_texts, "o ne"]), stage_for(), fan_in=2).collect()}
    texts = dict(enumerate([*odd_texts, "o ne"], 1))
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(SPACE, "", t or ""), []).append(i)
    assert len(rows) == len(texts)
    for bare, ids in groups.items():
        best = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            r = rows[i]
            assert (r.keep_id, r.group_size, r.kept) == (best, len(ids), i == best)
            assert r.text_sha256 == hashlib.sha256(bare.encode()).hexdigest()


def removed_by_hand(texts, width=50):
    first, out = {}, {}
    for i, t in sorted(texts.items()):
        words = words_of(t)
        gone = set()
        for j in range(len(words) - width + 1):
            if first.setdefault(tuple(words[j:j + width]), i) < i:
                gone.update(range(j, j + width))
        out[i] = len(words), len(gone), hashlib.sha256(" ".join(w for j, w in enumerate(words) if j not in gone).encode()).hexdigest()
    return out


@pytest.mark.parametrize("remove", [substring_dedup.remove_repeated_passages, suffix_dedup.remove_repeated_suffixes])
def test_repeated_passages(make_docs, stage_for, odd_texts, text, remove):
    shared, other = text(10, 80), text(11, 50)
    texts = [*odd_texts, text(12, 30) + " " + shared + " " + text(13, 20), shared, other + " " + text(14, 9) + " " + shared,
             text(15, 60) + "\n" + other, "a b " * 100, "b a " * 60, "q " + "a b " * 40]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in digests(remove(make_docs(texts), stage_for())).collect()}
    assert got == removed_by_hand(dict(enumerate(texts, 1)))


def test_removal_keeps_columns(make_docs, stage_for, text):
    docs = make_docs([text(1, 60), text(1, 60)])
    rows = substring_dedup.remove_repeated_passages(docs, stage_for()).select("row.*").collect()
    assert sorted(rows) == sorted(docs.collect())


def test_near_duplicates(make_docs, stage_for, odd_texts, text):
    base = text(20, 200).split()
    texts = [*odd_texts, " ".join(base), " ".join(base).upper()]
    for k in range(12):                                     # copies with more and more changed words
        copy = list(base)
        for j in range(k):
            copy[7 + 15 * j] = f"new{k}"
        texts.append(" ".join(copy))
    rows = {r.doc_id: r for r in minhash_dedup.near_duplicates(make_docs(texts), stage_for()).collect()}
    sets = {}
    for i, t in enumerate(texts, 1):
        w = words_of(t, lower=True)
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = min(least[i], least[j])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {
        i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_links_that_no_centre_shows(make_docs, stage_for, text):
    """A chain of edits: its ends are not similar, but all are one group."""
    words, texts = text(30, 120).split(), []
    for k in range(10):
        words[10 * k:10 * k + 2] = [f"n{k}", f"m{k}"]
        texts.append(" ".join(words))
    rows = minhash_dedup.near_duplicates(make_docs(texts[::-1]), stage_for()).collect()
    assert {r.component_id for r in rows} == {1}


def test_pieces_equal_the_library(make_docs, odd_texts):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in piece_codec.encode_texts(make_docs(odd_texts), path).collect():
        ids = model.encode(odd_texts[r.doc_id - 1] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == model.decode(ids)


def test_packing_places_every_row(spark, stage_for):
    """Repeated pieces and pieces of documents without an id each get a place of their own."""
    rows = [(i, 0, n) for i, n in ((1, 5), (1, 5), (None, 7), (None, 3), (2**60 + 1, 9), (3, 1))]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    got = packing.pack(pieces, stage_for(), capacity=10, group_pieces=2).collect()
    assert sorted(map(str, rows)) == sorted(str((r.doc_id, r.piece, r.length)) for r in got)
    used = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 10
    assert not packing.pack(pieces.limit(0), stage_for()).collect()


def test_packing(make_docs, stage_for, odd_texts, text):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*odd_texts, *(text(i, 20 * i) for i in range(40))]
    plain = Tokenizer.from_file(path)
    pieces = stage_for()(packing.cut_documents(make_docs(texts), path, with_ids=True), "pieces")
    placed = packing.pack(pieces, stage_for(), group_pieces=20).collect()
    docs, rooms = {}, {}
    for r in placed:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        docs.setdefault(r.doc_id, []).append(r)
        rooms.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in enumerate(texts, 1):
        own = sorted(docs[i], key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 2048 for r in own[1:])
        assert [r.start for r in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    for parts in rooms.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    bound = packing.lower_bound(np.array([r.length for r in placed]), 2048)
    assert len(rooms) <= 1.1 * bound                         # in tiny groups
    together = packing.pack(pieces, stage_for()).select("sequence_id").distinct().count()
    assert bound <= together <= bound + 1


def test_token_table_splits_like_the_tokenizer():
    table = packing.TokenTable(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["".join(around.format(c, c, c) for c in map(chr, range(first, first + 64)))
             for first in range(0, 0x3000, 64) for around in ("a{}b 1{}2 {}", " {}'s{}\n\n {}x  ")]
    whole = [np.array(e.ids, "<u4").tobytes() for e in table.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert table.encode(texts) == whole


def test_new_parts_go_straight_to_the_model():
    table = packing.TokenTable(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "Straße, 12 naïve  words’ ends\n\n and ½ more"
    whole = np.array(table.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    table.tokenizer = None                                   # splitting each part again takes most of the time
    assert table.encode([text, text]) == [whole, whole]


def test_full_token_table_keeps_parts_in_use(monkeypatch, text):
    monkeypatch.setattr(packing, "TABLE_SIZE", 40)
    table = packing.TokenTable(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i in range(12):
        words = text(i, 30) + " always"
        assert table.encode([words]) == [np.array(table.tokenizer.encode(words, add_special_tokens=False).ids, "<u4").tobytes()]
        assert len(table.recent) + len(table.older) < 150 and " always" in table.recent | table.older


def test_lower_bound_is_met_or_below():
    draw = np.random.default_rng(1)
    for _ in range(30):
        lengths = draw.integers(1, 101, 200)
        bound, rooms = packing.lower_bound(lengths, 100), packing.best_fit(lengths, 100)[2]
        assert -(-lengths.sum() // 100) <= bound <= len(rooms)
    assert packing.lower_bound(np.array([60, 60, 60]), 100) == 3


def test_shards(make_docs, stage_for, odd_texts, text):
    texts = [*odd_texts, *(text(i, 5) for i in range(300))]
    rows = sharding.write_shards(make_docs(texts), stage_for(), shards=4, bucket_bytes=40_000).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts, 1)) and len(rows) == len(texts)
    for shard in range(4):
        own = sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own))) and len(own) > 40
        assert [r.doc_id for r in own] != sorted(r.doc_id for r in own)


def test_empty_tables(make_docs, stage_for):
    from lumenstat.llm import toxicity
    none = make_docs(["x"]).where("doc_id < 0")
    tokens = os.environ["TOKENIZER_DIR"]
    labels = none.select("doc_id", none["key"].alias("toxic"))
    for found in (exact_dedup.deduplicate(none, stage_for()), minhash_dedup.near_duplicates(none, stage_for()),
                  digests(substring_dedup.remove_repeated_passages(none, stage_for())),
                  digests(suffix_dedup.remove_repeated_suffixes(none, stage_for())),
                  piece_codec.encode_texts(none, f"{tokens}/piece_bpe_32k.model"), packing.pack_documents(none, stage_for()),
                  sharding.write_shards(none, stage_for()), toxicity.predict(none, labels)):
        assert found.count() == 0
