"""Every document operator against a plain computation on small rows, odd ones included."""

import glob
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from tunestar.llm import decontamination, packing, secrets, sentence_spans, simhash, substrings, token_files
from tunestar.llm.cuts import keyed_documents
from tunestar.llm.tokenizer import PieceEncoder, forget_pieces, tokenizer_file

WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliett kilo lima mike november".split()
SCHEMA = "doc_id long, text string, id long, version string, score string, component_id int"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(w + "." * (i % 7 == 6) for i, w in enumerate(rng.choice(WORDS, n)))


PASSAGE = prose(1, 70)
TEXTS = [
    (0, prose(2, 60)), (1, None), (2, ""), (3, "   \n "), (4, f"{prose(3, 40)} {PASSAGE} {prose(4, 40)}"),
    (5, f"{prose(5, 30)} {PASSAGE} {prose(6, 9)}"), (6, prose(7, 20_000)), (7, prose(2, 60)), (7, prose(2, 60)),
    (8, "two words"), (9, "ä" * 60 + "  b   c\n d"), (10, "ä" * 60), (None, prose(8, 30)), (11, "x" * 5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "v", "s", 2) for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def as_rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_piecewise_encoding_equals_encoding_whole_texts(encode):
    texts = [
        "", " ", "  ", "a  b", "a   b\n  c", "x \n y ", "   lead", "it's  we'll", "tab\t x  y", "end ", "\n",
        "<|endoftext|> a<|endoftext|>b", "é  z", "日本 語。 x", "a\x1c b\x1c  c", prose(1, 500),
        "x  <|endoftext|>  b <|endoftext|", "<|endoftext|>", " <|endoftext|> ",
        "a \xa0 \xa0\r\nb", "c \u3000 \u3000", "\xa0 \xa0", "\t", " \n", None,
    ]
    encoder = PieceEncoder(open(tokenizer_file(), encoding="utf-8").read(), most_bytes=2000)
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [encode(t) for t in texts]


def test_kept_pieces_stay_within_their_memory_also_without_spaces(encode):
    rng = np.random.default_rng(8)
    encoder = PieceEncoder(open(tokenizer_file(), encoding="utf-8").read(), most_bytes=1 << 20)
    for _ in range(40):
        text = "".join(map(chr, rng.integers(0x4E00, 0x9FA5, 30_000)))
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)
        assert sum(map(len, encoder.codes)) + encoder.ids.nbytes < 3 << 20


def test_pieces_that_came_again_outlast_those_that_came_once(encode):
    encoder = PieceEncoder(open(tokenizer_file(), encoding="utf-8").read(), most_bytes=1 << 20)
    for i in range(12):
        text = "the  common words\n of every text " + " ".join(f"once{i}x{k}" for k in range(1000))
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)
        assert "common" in encoder.codes and len(encoder.codes) < 6000
    encoder.codes.new.clear()
    encoder._trim()
    assert "common" in encoder.codes and "once11x1" not in encoder.codes


def test_token_files_are_stored_for_selective_reading(spark, scratch):
    many = spark.createDataFrame([(i, prose(i % 50, 60)) for i in range(3000)], "doc_id long, text string")
    token_files.write_token_files(many, f"{scratch}/small", row_group_bytes=4096, page_bytes=1024)
    (file,) = glob.glob(f"{scratch}/small/*.parquet")
    meta = pq.ParquetFile(file).metadata
    assert meta.num_row_groups > 1
    for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
        columns = {c.path_in_schema: c for c in (group.column(i) for i in range(group.num_columns))}
        assert all(c.has_offset_index and c.has_column_index for c in columns.values())
        assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
        assert "DELTA_BINARY_PACKED" in columns["part_start"].encodings


def test_token_files_read_back_what_was_encoded(spark, docs, no_docs, encode, scratch):
    token_files.write_token_files(docs, f"{scratch}/all")
    read = token_files.read_token_files(spark, f"{scratch}/all").orderBy("start").collect()
    assert sorted(((r.doc_id, r.tokens) for r in read), key=repr) == sorted(((i, [*encode(t), 2]) for i, t in TEXTS), key=repr)
    assert [r.start for r in read] == [0, *np.cumsum([r.n_tokens for r in read])[:-1]]
    assert [r.doc_id for r in read] == sorted((i for i, _ in TEXTS), key=lambda i: -1 if i is None else i)
    token_files.write_token_files(no_docs, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_places_every_piece_once_and_fills_sequences(docs, no_docs, encode):
    rows = packing.pack_documents(docs).collect()
    want = []
    for i, text in TEXTS:
        ids = [*encode(text), 2]
        first = (len(ids) - 1) % 1024 + 1
        starts = [0, *range(first, len(ids), 1024)]
        want += [(i, n, a, b - a, checksum(ids[a:b])) for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
    assert sorted((tuple(r)[:5] for r in rows), key=repr) == sorted(want, key=repr)
    held = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
    assert max(held.values()) <= 1024 and len(held) <= sum(held.values()) / 1024 + 2
    assert packing.pack_documents(no_docs).count() == 0


def test_a_full_set_of_open_sequences_closes_the_fullest():
    sequences = packing.OpenSequences(10, most_open=2)
    assert [sequences.place(n) for n in (4, 8, 7, 2, 3, 6)] == [(0, 0), (1, 0), (2, 0), (2, 7), (0, 4), (3, 0)]
    sequences = packing.OpenSequences(10, most_open=1)
    assert [sequences.place(n) for n in (4, 9, 1, 6)] == [(0, 0), (1, 0), (0, 4), (2, 0)]


def test_random_pieces_waste_under_two_percent():
    lengths = np.random.default_rng(0).integers(1, 1025, 30_000).tolist()
    sequences = packing.OpenSequences(1024, packing.OPEN_SEQUENCES)
    assert len({sequences.place(n)[0] for n in lengths}) * 1024 < sum(lengths) * 1.02


def brute_groups(rows):
    def one(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [one(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, f"{p:016x}", least[g]) for (i, _), p, g in zip(rows, prints, group)), key=repr)


def test_near_copies_are_grouped_and_one_stays(docs, no_docs):
    want = brute_groups(TEXTS)
    assert as_rows(simhash.near_copies(docs)) == want
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({(c if c is not None else p) for _, p, c in want})
    assert simhash.near_copies(no_docs).count() == simhash.drop_near_copies(no_docs).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 1 << 63, 200, np.uint64)
    values = np.concatenate([values, values ^ (np.uint64(1) << rng.integers(0, 64, 200, np.uint64)), values[:9] ^ np.uint64(31)])
    near = simhash.within_radius(values, simhash.bit_planes(values), radius)
    found = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, : len(values)]
    assert (found == (np.bitwise_count(values[:, None] ^ values) <= radius)).all()


def test_links_survive_splitting_large_buckets(spark):
    base = np.random.default_rng(5).integers(0, 1 << 62, 40).tolist()
    pairs = [(x, x ^ (1 << i % 60) ^ (1 << (i * 7 + 3) % 60) ^ (1 << (i * 13 + 5) % 60)) for i, x in enumerate(base)]
    prints = spark.createDataFrame([(int(x),) for pair in pairs for x in pair], "fingerprint long")
    found = {frozenset(r) for r in simhash.fingerprint_links(prints, large=2).collect()}
    assert found >= {frozenset(p) for p in pairs if p[0] != p[1]}


def brute_substrings(rows, size=50):
    order = lambda i: -1 if i is None else i
    first, out = {}, []
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - size + 1):
            first[data[at : at + size]] = min(first.get(data[at : at + size], order(i)), order(i))
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - size + 1):
            if first[data[at : at + size]] < order(i):
                gone[at : at + size] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        out.append((i, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("per_task", [2, 20_000])
def test_repeated_substrings(docs, no_docs, monkeypatch, per_task):
    monkeypatch.setattr(substrings, "STRETCHES_PER_TASK", per_task)  # 2: most anchors count as hot
    found = substrings.drop_repeated_substrings(docs).collect()
    got = [(*tuple(r)[:4], hashlib.sha256(r.kept).hexdigest()) for r in found]
    assert sorted(got, key=repr) == brute_substrings(TEXTS)
    assert substrings.drop_repeated_substrings(no_docs).count() == 0


def test_very_long_texts_are_compared_part_by_part(docs, monkeypatch):
    parts = substrings.text_parts
    monkeypatch.setattr(substrings, "text_parts", lambda batches, window: parts(batches, window, 700))
    found = substrings.drop_repeated_substrings(docs).collect()
    got = [(*tuple(r)[:4], hashlib.sha256(r.kept).hexdigest()) for r in found]
    assert sorted(got, key=repr) == brute_substrings(TEXTS)


def test_repeated_passages_go_from_later_documents_only(docs, no_docs):
    found = {r.doc_id: r for r in sentence_spans.drop_repeated_passages(docs).collect()}
    assert found[4].n_removed == 0 and found[5].n_removed > len(PASSAGE) / 2
    assert found[0].n_removed == 0 and found[7].n_removed > found[7].n_bytes * 0.8
    assert all(found[i].n_removed == 0 for i in (1, 2, 3, 8, 9, 10, None))
    assert sentence_spans.drop_repeated_passages(no_docs).count() == 0


def test_a_passage_with_many_continuations_never_meets_in_one_task(spark, monkeypatch):
    compare = substrings.held_by_smaller

    def bounded(texts, ids, window):
        held = [{x[i : i + window] for i in range(len(x) - window + 1)} for x in texts]
        assert max(sum(w in other for other in held) for own in held for w in own) <= 10
        return compare(texts, ids, window)

    monkeypatch.setattr(substrings, "STRETCHES_PER_TASK", 10)
    monkeypatch.setattr(substrings, "held_by_smaller", bounded)
    rows = [(i, f"{PASSAGE[:90]}{hashlib.sha256(bytes([i])).hexdigest()}") for i in range(60)]
    found = substrings.drop_repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = [(*tuple(r)[:4], hashlib.sha256(r.kept).hexdigest()) for r in found]
    assert sorted(got, key=repr) == brute_substrings(rows)


def test_stretches_whose_hashes_agree_by_half_stay(spark):
    letters = np.random.default_rng(4).integers(97, 123, (400_000, 50), np.uint8)
    letters[:, :42] = letters[0, :42]
    _, _, anchor, content = substrings.anchored_stretches(letters.ravel(), np.arange(len(letters) + 1) * 50)
    half = content >> np.uint64(32)
    order = np.lexsort((half, anchor))
    alike = np.flatnonzero((np.diff(half[order]) == 0) & (np.diff(anchor[order]) == 0))
    pairs = [order[i : i + 2] for i in alike if content[order[i]] != content[order[i + 1]]]
    rows = [(i, letters[k].tobytes().decode()) for i, k in enumerate(pairs[0])]
    found = substrings.drop_repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.n_removed for r in found] == [0, 0]


def test_a_passage_of_fifty_words_shares_a_span_wherever_it_stands():
    rng = np.random.default_rng(12)
    for words in (WORDS, [f"{a}{b}" for a in WORDS for b in WORDS]):
        for _ in range(300):
            passage = " ".join(rng.choice(words, 50))
            texts = [" ".join([*rng.choice(words, n), passage, *rng.choice(words, n)]).encode() for n in (9, 30)]
            texts += [passage.encode(), b"short text"]
            ends = np.cumsum([0, *map(len, texts)])
            document, *_, span = sentence_spans.sentence_spans(np.frombuffer(b"".join(texts), np.uint8), ends)
            first, second, alone = (set(span[document == i].tolist()) for i in range(3))
            assert first & second & alone


def test_dealing_a_frequent_span_to_several_tasks_changes_nothing(docs):
    keyed = keyed_documents(docs)
    places = as_rows(sentence_spans.repeated_spans(keyed))
    assert places and as_rows(sentence_spans.repeated_spans(keyed, places_per_share=1)) == places


def test_benchmark_items_are_found_also_when_changed(spark, docs, no_docs):
    item = " ".join(np.random.default_rng(11).choice(WORDS, 40))
    changed = item.replace(" ", ", ", 3).upper().split()
    changed[20] = "other"
    texts = [(1, f"{prose(20, 50)} {' '.join(changed)} {prose(21, 10)}"), (2, prose(22, 300)), (3, None), (4, item)]
    some = spark.createDataFrame([(i, t, 1, "v", "s", 2) for i, t in texts], SCHEMA)
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "a b"), (7, item)], "item_id long, text string")
    found = decontamination.find_leaks(some, bench).collect()
    # One changed word of forty spoils five of 36 shingles.
    assert {(r.doc_id, r.item_id) for r in found} == {(4, 7)} | ({(1, 7)} if 31 / 41 >= 0.8 else set())
    assert {r.doc_id for r in decontamination.find_leaks(some, bench, similarity=0.7).collect()} == {1, 4}
    kept = decontamination.drop_contaminated(some, bench)
    assert kept.columns == some.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3}
    assert decontamination.find_leaks(no_docs, bench).count() == 0
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == len(TEXTS)


def test_secrets_are_found_and_masked(spark, no_docs):
    # All credentials here are made up for the test.
    key, code = "AKIA" + "Q7" * 8, "zX9kQ2vB7mT4wR8pL1nC6"
    texts = [
        (1, f"é Token = '{'ab1.' * 3}' and {key}."), (2, f"password: short, see {'0f' * 8}"), (3, None), (4, ""),
        (5, f"run {code} now"), (6, f"commit {'9c' * 20} of release_notes_2024_final"), (7, "ſecret=abcdefghijklmnop"),
    ]
    some = spark.createDataFrame([(i, t, 1, "v", "s", 2) for i, t in texts], SCHEMA)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.scan_secrets(some).collect()}
    assert found == {
        1: [("assign", 2, 23), ("access", 29, 49)], 2: [("hex", 21, 37)], 3: [], 4: [], 5: [("random", 4, 25)],
        6: [("hex", 7, 47)], 7: [],
    }
    assert secrets.scan_secrets(some.union(some)).count() == 2 * len(texts)
    masked = {r.doc_id: r.text for r in secrets.mask_documents(some).collect()}
    assert masked[3] is None and masked[5] == "run [secret] now" and not re.search("AKIA|ab1", masked[1])
    assert secrets.scan_secrets(no_docs).count() == 0


def test_random_letters_are_secrets_and_words_are_not():
    encoding = secrets.vocabulary(open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb").read())
    rng = np.random.default_rng(2)
    letters = list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
    keys = ["".join(rng.choice(letters, 24)) for _ in range(100)]  # made-up keys
    assert sum(secrets.looks_random(key + end, encoding) for key in keys for end in ("", "2024")) > 195
    names = ["responsibilities_of_maintainers", "InternationalizationSupport2024", "2024-01-15_run-10-22-33-000123"]
    assert not any(secrets.looks_random(name, encoding) for name in names)


def test_every_long_string_is_held_against_every_known_secret():
    encoding = secrets.vocabulary(open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb").read())
    rng = np.random.default_rng(6)
    parts = ["zX9kQ2vB7mT4wR8pL1nC6", "0f" * 10, "AKIA" + "Q7" * 8, "token=zX9kQ2vB7mT4", "word", "x" * 30 + "=" + "0f" * 9]
    text = " ".join(rng.choice(parts, 400))  # made-up credentials
    found = secrets.find_secrets(text, encoding)
    known = [x for x in found if x[0] != "random"]
    want = [
        m.span() for m in secrets.LONG_STRING.finditer(text)
        if not any(s < m.end() and m.start() < e for _, s, e in known) and secrets.looks_random(m[0], encoding)
    ]
    assert want and [x[1:] for x in found if x[0] == "random"] == want


def test_forgetting_pieces_returns_freed_memory():
    def resident():
        with open("/proc/self/statm", encoding="ascii") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    blocks = [bytes(1000) for _ in range(100_000)]
    last = blocks[-1]  # lies behind the others and keeps the heap from shrinking
    del blocks
    before = resident()
    forget_pieces()
    assert last and before - resident() > 50_000_000
