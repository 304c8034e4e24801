"""Document operators against brute force and the tokenizers library, on
texts made up for these tests."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesloom.llm import bpe, decontamination, language_id, simhash, token_store, toxicity
from salesloom.llm.files import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length int"
WORDS = [f"w{i}" for i in range(60)]
ITEMS = [(1, " ".join(WORDS[:20])), (2, "only four words here"), (3, None), (4, "--"), (1, " ".join(WORDS[:20]))]
TEXTS = [
    None, "", "   ", "...!?", "one", "Two words",
    "before " + ", ".join(WORDS[3:17]).upper() + " after and more words to keep the rest of this text large enough to stay",
    "it says ONLY four, words here twice: only four words here; and much more text around the leaked part stays",
    " ".join(WORDS[:9]), "é è 日本語 😀 ½ don't </w> <|endoftext|> x" * 3, "a" * 3000, "same text " * 40, "same text " * 40,
    "long " * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", len(t or ""), 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_leaks_equal_brute_force(docs, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in ITEMS:
        own = words(text)
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k:k + size]), set()).add(str(item))
    want = []
    for row in docs.collect():
        own, hit, found = words(row.text), set(), set()
        for window, owners in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        want.append((row.doc_id, len(own), len(hit), sorted(found)))
    got = [(r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in decontamination.benchmark_leaks(docs, items).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert sum(n > 0 for _, _, n, _ in got) == 3


def test_removed_leaks_leave_clean_texts(docs, items):
    cleaned = decontamination.remove_leaks(docs, items)
    assert cleaned.columns == docs.columns
    assert cleaned.count() == docs.count()
    assert decontamination.benchmark_leaks(cleaned, items).where("n_hit > 0").count() == 0
    texts = {r.doc_id: r for r in cleaned.collect()}
    assert texts[6].text.startswith("before ") and texts[6].n_chars == len(texts[6].text)
    assert texts[12].text == TEXTS[12] and texts[0].text is None


def test_columns_of_any_name_pass_through_the_stages(spark, items, monkeypatch):
    own = ["_hash", "_kept_id", "_clean", "_now", "_spans", "row", "no_id", "id", "kept", "names", "name", "text_hash", "component"]
    docs = spark.createDataFrame([(i, t, *[f"{c}{i}" for c in own]) for i, t in enumerate(["a b c d e f g", "h i j k l m", TEXTS[6]])],
                                 ", ".join(["doc_id long", "text string", *[f"{c} string" for c in own]]))

    def kept(table):
        assert table.columns == docs.columns
        return {r.doc_id: tuple(r)[2:] for r in table.collect()}

    want = {r.doc_id: tuple(r)[2:] for r in docs.collect()}
    assert kept(simhash.keep_one_per_group(docs)) == want
    assert kept(decontamination.remove_leaks(docs, items)) == want
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 10)
    assert kept(decontamination.remove_leaks(docs, items)) == want
    named = docs.withColumn("lang", F.lit("en"))
    toxic = toxicity.toxicity_model(named, spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id long, toxic int"))
    for stage in (toxicity.keep_clean(named, toxic), language_id.keep_identified(named, language_id.language_model(named))):
        assert stage.columns == named.columns
        assert {r.doc_id: tuple(r)[2:-1] for r in stage.collect()}.items() <= want.items()


def test_removed_leaks_do_not_depend_on_how_items_are_dealt(spark, monkeypatch):
    first, second = [f"a{i}" for i in range(30)], [f"b{i}" for i in range(30)]
    items = spark.createDataFrame([(1, " ".join(first)), (2, " ".join(second)), (3, " ".join(first[25:] + second[:5]))],
                                  "item_id long, text string")
    own = [f"own{i}" for i in range(40)]
    texts = [first + own + second, second[:15] + first + second[15:] + own * 2, first[:15] + second + first[15:] + own * 2,
             own + first[15:] + second[:15] + own, own]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(9, None)], "doc_id long, text string")
    whole = sorted(map(tuple, decontamination.remove_leaks(docs, items).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 30)
    assert sorted(map(tuple, decontamination.remove_leaks(docs, items).collect())) == whole
    assert [(i, (t or "").split()) for i, t in whole] == [(1, own * 2), (2, own * 2), (3, own * 2), (4, own), (9, [])]


def test_unrelated_texts_without_an_id_or_with_the_same_one_stay(spark):
    texts = [" ".join(f"{word}{i}" for i in range(50)) for word in "abcdefgh"]
    rows = [(None, t) for t in texts[:5]] + [(7, t) for t in texts[5:]]
    docs = spark.createDataFrame([*rows, *rows, (8, texts[0]), (9, texts[6])], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(map(str, kept)) == sorted(map(str, [(8, texts[0]), *rows[1:]]))


def test_near_duplicates_equal_brute_force(docs):
    def fingerprint(text):
        own = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").lower()) if w]
        shingles = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.near_duplicates(docs).collect()
    texts = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64)) for r in rows) == sorted((str(i), f) for i, f in texts)
    component = {i: i for i, _ in texts if i is not None}
    for _ in texts:
        for i, f in texts:
            for j, g in texts:
                if i is not None and j is not None and (f ^ g).bit_count() <= 2:
                    component[i] = component[j] = min(component[i], component[j])
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == component
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == set(component.values())


def test_close_fingerprints_are_all_linked():
    draw = np.random.default_rng(5)
    seeds = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([seeds ^ (np.uint64(1) << draw.integers(0, 64, 40, dtype=np.uint64)) for _ in range(20)]))
    keys = np.zeros(len(codes), np.uint64)
    order = np.argsort(simhash.gray_rank(codes))
    found = {tuple(sorted(p)) for i, j in simhash.close_pairs(keys, codes[order], 2)
             for p in zip(codes[order][i].tolist(), codes[order][j].tolist())}
    want = {(a, b) for a in codes.tolist() for b in codes.tolist() if a < b and (a ^ b).bit_count() <= 2}
    assert found == want


def test_tokens_equal_the_library(docs):
    definition = bpe.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    rows = docs.select("text", bpe.encode_and_decode(docs, definition).alias("t")).collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.t.ids == ids
        assert row.t.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs):
    definition = bpe.tokenizer_file("byte_bpe_50k.json")
    library, folder = Tokenizer.from_str(definition), new_folder(spark, "tokens")
    files = token_store.write_tokens(docs, folder, definition)
    start, want = 0, []
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    for doc_id, text in rows:
        ids = [*library.encode(text, add_special_tokens=False).ids, token_store.END_OF_TEXT]
        want.append((str(doc_id), start, ids))
        start += len(ids)
    got = [(str(r.doc_id), r.start, np.frombuffer(r.tokens, "<u4").tolist()) for r in token_store.read_tokens(files, folder).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("tokens", [np.array([7]), np.arange(50_000), np.repeat([3, 9], [100_000, 1]),
                                    np.random.default_rng(1).geometric(0.01, 70_000)])
def test_coded_blocks_decode(tokens):
    table = token_store.Frequencies.of(tokens)
    assert table.shares.sum() == 1 << token_store.SCALE_BITS and table.shares.min() > 0
    assert np.array_equal(table.decode(table.encode(tokens), len(tokens)), tokens)


@pytest.fixture(scope="module")
def labelled(spark):
    """Two made-up languages; in each, a made-up insult marks toxic texts."""
    draw = np.random.default_rng(3)
    words = {"xa": ["kalo", "mira", "tano", "suli", "pora"], "xb": ["grund", "schwelk", "pfort", "zweng", "krump"]}
    rows = []
    for i in range(1200):
        lang = "xa" if i % 2 else "xb"
        text = draw.choice(words[lang], 30).tolist()
        if toxic := int(i % 5 == 0):
            text[int(draw.integers(30))] = "vilkat" if lang == "xa" else "dreckol"
        rows.append((i, " ".join(text), lang, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_held_out_languages_and_toxicity(labelled):
    learned, held = labelled.where("doc_id % 4 > 0"), labelled.where("doc_id % 4 = 0")
    languages = language_id.train(learned)
    found = held.select("lang", language_id.identify(held, languages).alias("f")).collect()
    assert all(r.f.lang == r.lang and 0 <= r.f.score <= 1 for r in found)
    model = toxicity.train(learned, learned.select("doc_id", "toxic"), languages)
    scores = held.select("toxic", toxicity.toxicity(held, model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in scores]) > 0.97


def test_rare_languages_are_learned_from_large_tables(spark, labelled):
    rare = [(2000 + i, f"ozzo uvvu izzi {'ezze ' * (i % 3)}", "xc", 0) for i in range(12)]
    model = language_id.train(labelled.unionByName(spark.createDataFrame(rare, labelled.schema)), train_rows=60)
    assert model.languages == ["xa", "xb", "xc"]
    assert np.allclose(np.exp(model.prior), np.array([600, 600, 12]) / 1212)
    assert model.languages[model.predict("izzi ozzo")[0]] == "xc"


def test_all_rows_of_common_languages_count(spark):
    rows = spark.range(24_000).select(F.concat(F.lit("oz "), "id").alias("text"), F.lit("xa").alias("lang"))
    model = language_id.train(rows)
    # A bucket's smoothed share tells its count beside a bucket without any.
    counts = (np.exp(model.weights[:, 0].astype(float) - model.weights.min()) - 1) / 2
    assert np.allclose(counts[language_id.grams_of(language_id.letters_of("oz"))], 24_000, rtol=0.001)


def test_rare_insults_are_learned_from_all_labels(spark):
    """Made-up words; each insult marks five texts, one of them held out,
    and as many words as rare mark clean ones."""
    draw = np.random.default_rng(5)
    rare = ["".join(letters) for letters in draw.choice(list("abcdefghijklmnopqrstuvwxyz"), (3200, 9))]
    rows = [(i, f"kalo mira {rare[i % 3200]} tano suli", i % 2, i // 3200) for i in range(16_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, copy int")
    learned, held = docs.where("copy > 0"), docs.where("copy = 0")
    model = toxicity.train(learned, learned.select("doc_id", "toxic"), language_id.train(docs.limit(0).withColumn("lang", F.lit("xa"))))
    scores = held.select("toxic", toxicity.toxicity(held, model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in scores]) > 0.95


def test_texts_without_letters_and_models_without_rows(docs, labelled):
    none = language_id.train(labelled.limit(0))
    assert {r[0] for r in docs.select(language_id.identify(docs, none)["lang"]).collect()} == {"und"}
    assert language_id.keep_identified(docs, none).count() == docs.count()
    languages = language_id.train(labelled)
    without = {r.doc_id for r in docs.collect()} - {r.doc_id for r in language_id.keep_identified(docs, languages).collect()}
    assert without == {0, 1, 2, 3}
    untrained = toxicity.train(labelled, labelled.select("doc_id", "toxic").limit(0), languages)
    assert toxicity.keep_clean(docs, untrained).count() == docs.count()


def test_empty_tables_give_empty_results(spark, docs, items):
    empty = docs.limit(0)
    definition = bpe.tokenizer_file("word_bpe_49k.json")
    assert decontamination.benchmark_leaks(empty, items).count() == 0
    assert decontamination.benchmark_leaks(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert bpe.token_digests(empty, definition).count() == 0
    folder = new_folder(spark, "tokens")
    files = token_store.write_tokens(empty, folder, bpe.tokenizer_file("byte_bpe_50k.json"))
    assert token_store.read_tokens(files, folder).count() == 0
