"""Each operator against a brute-force version or the tokenizer's library, on small made-up rows."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sightline.llm import bpe, language_model, neighbours, ngram_join, packing, passages, quality, token_counts, token_files, warc
from sightline.llm.words import WordNumbers

SCHEMA = "doc_id long, text string, block int, slot string, ids string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    """Random words with copies, near copies, a shared passage, and odd texts."""
    draw = random.Random(4)
    words = ["".join(draw.choice("aeioubdgklmnprst") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    passage = " ".join(draw.choice(words) for _ in range(40))
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(60, 160))) for _ in range(30)]
    texts += [texts[3], texts[3], texts[5] + " end", texts[6].replace(" ", "  "), passage + " " + texts[7], texts[8] + "\n" + passage]
    texts += ["", None, " ", "\n\n", "one", "Zwölf Übel é 中文 😀", "same " * 300, "| # | % " * 40, "x" * 3000, "<|endoftext|> a<|endoftext|>", texts[9] * 30]
    return dict(enumerate(texts))


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, 1, "x", "y") for k, t in TEXTS.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_covers_every_id_once_with_little_padding(docs, empty):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    ids = {k: np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for k, t in TEXTS.items()}
    rows = packing.pack(docs.coalesce(1), tokenizer("byte_bpe_50k.json"), capacity=256).collect()
    found, places = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids == ids[r.doc_id][r.start : r.start + r.length].tobytes() and r.ids_crc32 == zlib.crc32(r.ids)
        found[r.doc_id].append((r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    gapless = lambda spans, end: [a for a, _ in sorted(spans)] + [end] == [0, *np.cumsum([n for _, n in sorted(spans)])]
    assert all(gapless(found[k], len(v)) for k, v in ids.items())
    assert all(gapless(p, sum(n for _, n in p)) for p in places.values())
    assert len(places) == -(-sum(map(len, ids.values())) // 256)
    assert packing.pack(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_fullest_fill_is_the_best_subset_sum():
    draw = random.Random(1)
    for _ in range(50):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(4)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        fill = packing.fullest_fill(counts, 40)
        assert all(n <= counts[length] for length, n in fill.items())
        assert sum(length * n for length, n in fill.items()) == max(s for s in sums if s <= 40)


def test_bpe_matches_the_library_and_returns_the_text(docs, empty):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect():
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert r.text == text
    assert bpe.encode_documents(empty, path).count() == 0


def test_quality_ledger_measures_and_ablates(docs, empty):
    rows = {r.doc_id: r for r in quality.build_ledger(docs).collect()}
    assert rows[42].n_repeat_words == 300 and rows[43].n_symbols == 160 and rows[37].n_words == 0
    assert quality.measure_text("a b\na b\n\nc")[3:5] == (3, 1)
    ledger = quality.build_ledger(docs)
    kept = {r.doc_id for r in ledger.filter(~quality.fails(quality.STANDARD)).collect()}
    assert set(range(30)) <= kept and not kept & {36, 37, 42, 43}
    for r in quality.ablation(ledger, quality.STANDARD).collect():
        bit = 1 << list(quality.RULES).index(r.rule)
        assert (r.failed, r.failed_alone) == (sum(x.failures & bit > 0 for x in rows.values()), sum(x.failures == bit for x in rows.values()))
    assert quality.build_ledger(empty).count() == 0


def test_token_files_round_trip_and_keyed_access(spark, docs, empty, tmp_path):
    path, library = tokenizer("word_bpe_49k.json"), Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    repeated = docs.union(spark.createDataFrame([(None, "no id", 0, "", ""), (4, "zz again", 0, "", "")], SCHEMA))
    token_files.write_token_files(repeated, path, f"{tmp_path}/shards")
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_path}/shards").collect()}
    encode = lambda text: library.encode(text or "", add_special_tokens=False).ids + [2]
    start = 0
    for doc_id in [None, *TEXTS]:
        ids = encode("no id") if doc_id is None else encode(TEXTS[doc_id]) + (encode("zz again") if doc_id == 4 else [])
        assert np.frombuffer(rows[doc_id].ids, "<u4").tolist() == ids and rows[doc_id].start == start
        start += len(ids)
    wanted = spark.createDataFrame([(3,), (40,), (999,), (-5,)], "doc_id long")
    found = {r.doc_id: r.ids for r in token_files.fetch_documents(spark, f"{tmp_path}/shards", wanted).collect()}
    assert found == {3: rows[3].ids, 40: rows[40].ids}
    outside = spark.createDataFrame([(None,), (-99,)], "doc_id long")
    assert [(r.doc_id, r.ids) for r in token_files.fetch_documents(spark, f"{tmp_path}/shards", outside).collect()] == [(None, rows[None].ids)]
    token_files.write_token_files(empty, path, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_word_encoder_equals_the_library_on_odd_words():
    path, draw = tokenizer("word_bpe_49k.json"), random.Random(3)
    library, encoder = Tokenizer.from_file(path), token_files.word_encoder(path)
    characters = "aAbÉİßſΣς'’,.-_|<>&#0 1\t\u00a0\u3000中😀\u0301\u200b"
    texts = ["".join(draw.choice(characters) for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    texts += ["a<|endoftext|>b x", "<|startoftext|>", "<|endoftext|", "|>x", "don't.", "x'.", "a.'s,", "é,,", "9%", "--", "a--", "ſ."]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(texts)] == expected


def test_transducer_counts_like_the_library_at_any_chunk_size(docs, empty, monkeypatch):
    path = tokenizer("piece_bpe_32k.model")
    model, counter = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.counter(path)
    assert all(r.n_tokens == len(model.encode(TEXTS[r.doc_id] or "")) for r in token_counts.count_tokens(docs, path).collect())
    for size in (1, 2, 5, 64):
        monkeypatch.setattr(token_counts, "CHUNK", size)
        for text in ("  two  spaces ", "▁mark ▁", "<s> </s>", TEXTS[0], "return    x\n" * 4):
            assert counter.count(text) == len(model.encode(text))
    assert token_counts.count_tokens(empty, path).count() == 0


def test_transducer_cuts_each_piece_once_to_tell_which_pieces_stand_together(monkeypatch):
    draw, cuts, cut = random.Random(4), [], token_counts.Transducer.merge
    monkeypatch.setattr(token_counts.Transducer, "merge", lambda machine, text: cuts.append(text) or cut(machine, text))
    for _ in range(60):
        pieces = ["a", "b", "c"]
        for _ in range(20):
            pieces.append(draw.choice(pieces) + draw.choice(pieces))
        machine = token_counts.Transducer({piece: -float(k) for k, piece in reversed([*enumerate(pieces)])})
        made = [piece for piece in machine.scores if machine.adjacent("", piece)]
        ordered = [piece for piece in made if machine.merges[piece]]
        cuts.clear()
        found = {(a, b): machine.adjacent(a, b) for a in ordered for b in ordered}
        assert not cuts
        found |= {(a, b): machine.adjacent(a, b) for a in made for b in machine.scores}
        assert all(together == (cut(machine, a + b)[0] == [a, b]) for (a, b), together in found.items())


def test_triggers_do_not_depend_on_chunks(monkeypatch):
    data = np.frombuffer((TEXTS[0] * 3).encode(), np.uint8)
    whole = passages.in_chunks(passages.triggers, data, 50)
    monkeypatch.setattr(passages, "CHUNK", 70)
    assert (passages.in_chunks(passages.triggers, data, 50) == whole).all() and len(whole) == len(data) - 49


@pytest.mark.parametrize("gathered", [64, 1])
def test_repeated_passages_match_brute_force(docs, empty, gathered):
    """Also where triggers with differing phrases are compared window by window."""
    seen, expected = set(), {}
    for doc_id, text in TEXTS.items():
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = True
        seen.update(windows)
        expected[doc_id] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert {r.doc_id: r.kept for r in passages.remove_repeated_passages(docs, 50, gathered).collect()} == expected
    assert passages.remove_repeated_passages(empty, 50).count() == 0


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {}
    for doc_id, text in TEXTS.items():
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[k]] == component[k] for k in sets):
            break
    rows = ngram_join.near_duplicates(docs, size=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(s), component[k]) for k, s in sets.items()}
    assert ngram_join.near_duplicates(empty).count() == 0


def test_language_model_counts_and_probabilities(docs, empty):
    rows = language_model.score_documents(docs, tokenizer("byte_bpe_50k.json")).collect()
    assert len(rows) == len(TEXTS)
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for k, t in TEXTS.items()}
    out = {k for k in TEXTS if zlib.crc32(str(k).encode()) % 7 == 2}
    counts = Counter(token for k in TEXTS if k not in out for token in tokens[k])
    total = sum(counts.values())
    for r in rows:
        assert r.held_out == (r.doc_id in out) and r.n_tokens == len(tokens[r.doc_id]) and r.train_tokens == total
        assert r.n_known == sum(counts[token] > 0 for token in tokens[r.doc_id])
        base = sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base) and -math.inf < r.score < 0
    train = [r for r in rows if not r.held_out]
    assert sum(r.score for r in train) > sum(r.base_score for r in train)
    assert language_model.score_documents(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_language_model_knows_the_order_of_words(spark):
    draw = random.Random(6)
    kinds = ["the a one this".split(), "old green small quiet".split(), "house river tree bird".split(), "sees finds likes hears".split()]
    sentence = lambda: " ".join(draw.choice(words) for words in kinds)
    texts = [" ".join(sentence() for _ in range(10)) for _ in range(1500)]
    mixed_up = {1500 + k: " ".join(draw.sample(texts[k].split(), 40)) for k in range(1500) if zlib.crc32(str(k).encode()) % 7 == 2}
    held_out = {k: t for k, t in mixed_up.items() if zlib.crc32(str(k).encode()) % 7 == 2}
    rows = [*enumerate(texts), *held_out.items()]
    scores = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer("byte_bpe_50k.json")).collect()}
    assert len(held_out) > 10
    for k in held_out:
        assert scores[k].score < scores[k - 1500].score - 10 and scores[k - 1500].score > scores[k - 1500].base_score


def test_language_model_keeps_a_block_in_half_the_space_of_its_text():
    draw = random.Random(8)
    words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(5000)]
    texts = [" ".join(draw.choices(words, k=500)) for _ in range(200)]
    table = pa.table({"block": pa.array([3] * 200, pa.int32()), "doc_id": pa.array(range(200), pa.int64()), "text": texts})
    row = language_model.read_block(tokenizer("byte_bpe_50k.json"))(table).to_pylist()[0]
    assert 2 * sum(len(row[name]) for name in language_model.PARTS) < sum(map(len, texts))
    text = language_model.Text.of(row)
    numbers = WordNumbers()
    assert text.keys[text.at].tolist() == [n for t in texts for n in numbers.of([*t.encode().split(), b"\n"]).tolist()]
    assert text.ends.tolist() == [501 * (k + 1) for k in range(200)] and text.starts[-1] == len(text.ids)


def test_language_model_scores_a_full_block_in_little_memory():
    draw, path = random.Random(8), tokenizer("byte_bpe_50k.json")
    words = ["".join(draw.choice("aeioubdgklmnprst") for _ in range(draw.randint(2, 7))) for _ in range(20000)]
    texts = [" ".join(draw.choices(words, k=2000)) for _ in range(language_model.BLOCK_BYTES // 11000)]
    table = pa.table({"block": pa.array([0] * len(texts), pa.int32()), "doc_id": range(len(texts)), "text": texts})
    row = language_model.read_block(path)(table).to_pylist()[0]
    subwords = language_model.Subwords(np.ones(len(language_model.begins_word(path))), language_model.begins_word(path))
    tracemalloc.start()
    try:
        language_model.word_scores(language_model.Text.of(row), language_model.Attention(language_model.first_weights(), subwords))
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_word_probabilities_sum_to_one_over_all_next_subwords():
    path = tokenizer("byte_bpe_50k.json")
    begins = language_model.begins_word(path)
    subwords = language_model.Subwords(np.random.default_rng(1).integers(0, 50, len(begins)).astype(float), begins)
    shares = np.bincount(subwords.group, np.exp(subwords.share), 2 * language_model.CLASSES)
    assert shares == pytest.approx(np.ones(2 * language_model.CLASSES))


def test_attention_learns_along_its_gradient_and_sees_nothing_ahead():
    draw = np.random.default_rng(2)
    begins = np.arange(40) % 2 == 0
    subwords = language_model.Subwords(np.ones(40), begins)
    weights = draw.normal(size=language_model.WEIGHTS) * 0.3
    stream = draw.integers(0, 40, 200).astype(np.int32)
    places = np.array([[30], [90]]) + np.arange(-language_model.CONTEXT, language_model.SCORED)
    inside = places >= np.array([[20], [0]])
    layer = language_model.Attention(weights, subwords)

    def chances(text):
        classes, sums = layer.forward(text, places, inside)
        return classes / sums.sum(axis=1, keepdims=True)

    before, changed = chances(stream), stream.copy()
    changed[95:] = 0
    after = chances(changed)
    width = language_model.SCORED
    assert after[: width + 6] == pytest.approx(before[: width + 6]) and abs(after[width + 6 :] - before[width + 6 :]).max() > 1e-4
    target = subwords.group[stream[places[:, language_model.CONTEXT :].ravel()]]
    loss = lambda: -np.log(chances(stream)[np.arange(len(target)), target]).mean()
    start = loss()
    for _ in range(60):
        layer.train(stream, places, inside, 0.01)
    assert loss() < start - 0.5


def test_neighbours_find_nine_in_ten(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 12))
    vectors[1] = vectors[0]
    odd = [(600, None), (601, [0.0] * 12), (602, [float("nan")] * 12), (603, [1.0]), (None, [1.0] * 12), (604, [None] * 12)]
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(frame, frame.filter("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:5].tolist()) & set(found[q]))
    assert len(found) == 30 and hits >= 0.9 * 150
    assert neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_neighbours_of_scattered_vectors_among_clusters(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 12))
    vectors = np.concatenate([np.repeat(centres, 30, axis=0) + 0.01 * draw.normal(size=(600, 12)), 3 * draw.normal(size=(20, 12))])
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(frame, frame.filter("vec_id % 3 = 0 or vec_id >= 600"), k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    for q in range(600, 620):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert found[q] == np.argsort(-scores)[:5].tolist()
    assert len(found) == 220 and all(len(ids) == 5 for ids in found.values())


def test_neighbours_are_all_others_in_a_small_table(spark):
    vectors = np.random.default_rng(4).normal(size=(10, 12)) * np.geomspace(0.01, 100, 10)[:, None]
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    pairs = {(r.query_id, r.vec_id) for r in neighbours.nearest(frame, frame, k=20).collect()}
    assert pairs == {(a, b) for a in range(10) for b in range(10) if a != b}


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour: datetime(2026, 1, day, hour)
    tag = lambda value: [("ETag", value), ("Content-Length", "5"), ("X-New", value)]
    rows = [
        (1, "response", "http://www.A.org:80/p?b=2&a=1#x", at(1, 1), 200, tag('"1"'), "one"),
        (2, "response", "https://a.org/p?a=1&b=2", at(1, 5), 200, tag('"2"'), "two"),
        (3, "revisit", "http://a.org/p?a=1&b=2", at(1, 5), 304, [("etag", '"1"'), ("Content-Length", "0")], None),
        (4, "revisit", "http://a.org/p?a=1&b=2", at(3, 0), 304, [("ETag", 'W/"2"'), ("Content-Length", "0")], None),
        (5, "revisit", "http://a.org/p?a=1&b=2", at(3, 1), 304, [("ETag", '"3"')], None),
        (6, "revisit", "http://b.org/", at(3, 1), 304, None, None),
        (7, "revisit", None, None, 304, None, None),
        (8, "response", "http://a.org/p?a=1&b=2", at(2, 0), 500, None, "error"),
    ]
    schema = "record_id long, warc_type string, target_uri string, captured_at timestamp, status int, headers array<struct<name:string,value:string>>, payload string"
    found = {r.record_id: r for r in warc.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.original_id, r.outcome, r.payload) for k, r in found.items()} == {
        3: (1, "resolved", "one"), 4: (2, "resolved", "two"), 5: (2, "changed", None), 6: (None, "no_original", None), 7: (None, "no_original", None)}
    assert {h["name"]: h["value"] for h in found[4].headers} == {"ETag": 'W/"2"', "Content-Length": "5", "X-New": '"2"'}


def test_revisits_match_a_search_of_all_captures(spark):
    """Many captures of few addresses, some at the same moment, in the same minute or under the same id."""
    draw = random.Random(31)
    rows = []
    for k in range(700):
        at = datetime(2026, 1, draw.choice([1, 2, 5]), draw.choice([0, 9]), draw.choice([0, 1]), draw.randint(0, 3))
        kind = draw.choice(["response", "revisit", "revisit", "request"])
        rows.append((k, kind, draw.choice(["http://a.org/", "http://b.org/", None]), draw.choice([at, at, at, None]), draw.choice([200, 404]) if kind == "response" else 304, None, str(k), "x", "y"))
    rows += [r for r in rows if r[1] == "revisit"][:20]
    schema = "record_id long, warc_type string, target_uri string, captured_at timestamp, status int, headers array<struct<name:string,value:string>>, payload string, url string, day string"
    expected = []
    for r in rows:
        if r[1] == "revisit":
            earlier = [(o[3], o[0]) for o in rows if o[1] == "response" and o[4] == 200 and None not in (r[2], r[3], o[3]) and o[2] == r[2] and o[3] < r[3]]
            expected.append((r[0], max(earlier)[1] if earlier else None))
    got = warc.resolve_revisits(spark.createDataFrame(rows, schema).repartition(5)).collect()
    assert sorted(((r.record_id, r.original_id) for r in got), key=repr) == sorted(expected, key=repr)
    assert all(r.payload == (None if r.original_id is None else str(r.original_id)) for r in got)
    assert warc.resolve_revisits(spark.createDataFrame([], schema)).count() == 0


def test_near_copies_of_any_text_under_a_repeated_id_are_linked(spark):
    """Id 5 has two texts; 7 is near the second, 9 near the first."""
    draw = random.Random(21)
    words = lambda: [str(draw.randint(0, 10**6)) for _ in range(80)]
    a, b = words(), words()
    rows = [(5, a), (5, b), (7, b + ["end"]), (9, a + ["end"]), (3, words())]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in rows], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {(5, 5), (7, 5), (9, 5), (3, 3)}


def test_measurements_match_brute_force(docs):
    for r in quality.build_ledger(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r)[1 : 1 + len(expected)] == expected


def test_ablation_counts_what_each_rule_costs_alone(docs):
    ledger = quality.build_ledger(docs)
    failed = [{rule for k, rule in enumerate(quality.RULES) if r.failures >> k & 1} for r in ledger.collect()]
    got = {r.rule: (r.failed, r.failed_alone) for r in quality.ablation(ledger, quality.STANDARD).collect()}
    assert got == {rule: (sum(rule in f for f in failed), sum(f == {rule} for f in failed)) for rule in quality.RULES}
