"""Each corpus operator against a plain recomputation, on small rows that include odd ones."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from literalake.llm import exact_copies, main_text, near_vectors, packing, personal_data, repeated_passages, sentence_pieces, similar_documents
from literalake.llm import token_counts, toxicity

WORDS = [f"w{i}" for i in range(400)]


def texts_of(df):
    return {r.doc_id: r.text or "" for r in df.collect()}


def near_copies(seed, n=40):
    """Texts made up for the test: a few originals, each with edited copies and a shared passage."""
    rng = random.Random(seed)
    passage, out = " ".join(rng.choices(WORDS, k=15)), []
    while len(out) < n:
        base = rng.choices(WORDS, k=rng.randint(3, 80))
        for _ in range(rng.randint(1, 5)):
            words = [rng.choice(WORDS) if rng.random() < 0.02 else w for w in base]
            out.append(" ".join(words) + (f" {passage}" if rng.random() < 0.3 else ""))
    return list(enumerate(out))


def test_copies_keep_the_longest_then_the_first(odd):
    rows = {r.doc_id: r for r in exact_copies.copy_groups(odd).collect()}
    assert len(rows) == 9
    assert [rows[i].keep_id for i in (1, 2, 3)] == [3, 3, 3]
    assert [rows[i].keep_id for i in (4, 5, 6)] == [5, 5, 5]
    assert rows[4].group_size == 3 and rows[8].kept and rows[8].group_size == 1
    assert rows[4].text_sha256 == hashlib.sha256(b"onetwo").hexdigest()


def test_copies_that_differ_late_are_told_apart(documents):
    long = "x" * 9000
    rows = {r.doc_id: r.keep_id for r in exact_copies.copy_groups(documents([(1, long + "a"), (2, long + "b"), (3, long + " a")])).collect()}
    assert rows == {1: 3, 2: 2, 3: 3}


def test_similar_documents_equal_brute_force(documents):
    rows = near_copies(3) + [(100, None), (101, "  "), (102, "A b"), (103, "a B"), (104, "a b c")]
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {i: new if p == old else p for i, p in part.items()}
    found = similar_documents.similar_components(documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), part[i]) for i in sets}


def without_repeats(rows):
    """Texts less every 50 bytes that also start in a row with a smaller id, one window at a time."""
    least = {}
    for i, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            least[raw[k : k + 50]] = min(i, least.get(raw[k : k + 50], i))
    out = []
    for i, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 49):
            if least[raw[k : k + 50]] < i:
                gone[k : k + 50] = True
        out.append((i, bytes(np.frombuffer(raw, np.uint8)[~gone])))
    return sorted(out)


def test_repeated_passages_equal_brute_force(documents):
    rows = near_copies(5) + [(100, None), (101, "é" * 40), (102, "x" + "é" * 40), (103, "ab" * 60), (104, "ab" * 70)]
    found = repeated_passages.remove_repeats(documents(rows)).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == without_repeats(rows)


def test_repeated_passages_of_rows_that_share_an_id(documents):
    rows = near_copies(6) + [(i, text + " end") for i, text in near_copies(7, 20)] + near_copies(6)[:5]
    found = repeated_passages.remove_repeats(documents(rows + [(None, rows[0][1])])).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found if r.doc_id is not None) == without_repeats(rows)
    assert [bytes(r.kept).decode() for r in found if r.doc_id is None] == [rows[0][1]]


def test_a_passage_of_most_documents_is_spread_over_tasks(documents, monkeypatch):
    rng, common = random.Random(8), " ".join(WORDS[:14])
    rows = [(i, " ".join([*rng.choices(WORDS, k=20), common, *rng.choices(WORDS, k=i % 7)])) for i in range(90)]
    rows += [(100 + i, rows[3][1]) for i in range(40)]
    spread = []
    crowded = repeated_passages._crowded_phrases
    monkeypatch.setattr(repeated_passages, "CROWD", 40)
    monkeypatch.setattr(repeated_passages, "_crowded_phrases", lambda *a: spread.append(crowded(*a)) or spread[-1])
    found = repeated_passages.remove_repeats(documents(rows)).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == without_repeats(rows)
    assert len(spread[0]) > 1


def test_token_counts_and_packing_equal_the_library(odd, tokenizers):
    path = str(tokenizers / "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts_of(odd).items()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd, path).collect()} == {i: len(x) for i, x in ids.items()}
    pieces = sorted(packing.pack(odd, path, length=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    again = {i: [] for i in ids}
    for r in sorted(pieces, key=lambda r: r.start):
        again[r.doc_id] += np.frombuffer(bytes(r.ids), "<u4").tolist()
    assert again == {i: [*x, 1] for i, x in ids.items()}
    ends = np.cumsum([r.length for r in pieces])
    assert [r.sequence_id * 64 + r.offset for r in pieces] == [0, *ends[:-1]]


def test_sentence_pieces_equal_the_library_and_come_back(odd, documents, tokenizers):
    model = (tokenizers / "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = odd.unionByName(documents([(20, "the cat, " * 20_000)]))
    rows = {}
    for r in sorted(sentence_pieces.encode(docs, model).collect(), key=lambda r: r.chunk):
        rows.setdefault(r.doc_id, []).extend(r.ids)
    assert rows == {i: library.encode(t) for i, t in texts_of(docs).items()}
    assert texts_of(sentence_pieces.decode(sentence_pieces.encode(docs, model), model)) == texts_of(docs)


def test_chunk_matrices_give_the_same_pieces_as_one_search(tokenizers):
    codec = sentence_pieces.Codec((tokenizers / "piece_bpe_32k.model").read_bytes())
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices(["the", "ing", "er", "▁", "▁on", "é", "日", "s", "t", "h"], k=rng.randint(1, 25)))
        assert [i for part in sentence_pieces.scan(codec, text, 7) for i in part] == codec.library.encode("\n" + text)[2:]


def test_personal_data_spans_and_redaction(documents):
    # Contacts and numbers made up for the test.
    text = "é a.b@c.de, 1.2.3.4 or 1.2.3.999; card 4111 1111 1111 1111 not 4111 1111 1111 1112, +1 (234) 555-0100."
    docs = documents([(1, text), (2, None), (3, "nothing here"), (4, "x" * 500 + "@" + "y" * 50 + ".com")])
    spans = {r.doc_id: [text[s.start : s.end] for s in r.spans if s.base] for r in personal_data.find(docs).collect() if r.doc_id != 4}
    assert spans == {1: ["a.b@c.de", "1.2.3.4", "4111 1111 1111 1111", "+1 (234) 555-0100"], 2: [], 3: []}
    clean = texts_of(personal_data.redact(docs))
    assert clean[1].startswith("é [email], [ip] or 1.2.3.999; card [card] not ") and clean[1].endswith(", [phone].")
    assert clean[3] == "nothing here" and clean[4] == "[email]"


def test_toxicity_learns_sentences_from_document_labels(spark, documents):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(400):
        sentences = [" ".join(f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}n" for _ in range(6)) for _ in range(5)]
        if i % 4 == 0:
            sentences[2] += " nastyword"
        docs.append((i, ". ".join(sentences)))
        labels.append((i, int(i % 4 == 0)))
    table = documents([*docs, (900, None)])
    model = toxicity.fit(table, spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    rows = {r.doc_id: r for r in toxicity.score(table, model).collect()}
    assert all((rows[i].score >= 0.5) == bool(toxic) for i, toxic in labels[300:])
    assert rows[396].worst == 2 and "nastyword" in rows[396].worst_text and rows[900].score < 0.5


def test_near_vectors_count_links_and_copies(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((6, 32))
    rows = [(k, (base[k % 6] + 0.05 * rng.standard_normal(32)).tolist()) for k in range(30)]
    rows += [(40, rows[0][1]), (41, None), (42, [0.0] * 32), (43, [float("nan")] * 32), (44, [None] * 32), (45, [1.0, 2.0]), (46, [])]
    found = {r.vec_id: r for r in near_vectors.near_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[k].component_id for k in range(30)] == [k % 6 for k in range(30)]
    assert found[0].n_links == 5 and found[1].n_links == 4 and found[40].component_id == 0
    assert all(found[k].n_links == 0 and found[k].kept for k in range(41, 47))


def test_passes_over_vectors_grow_with_the_table_and_its_crowding():
    needed = [near_vectors.passes_needed(10**k) for k in range(8)]
    assert needed == sorted(needed) and needed[3] == near_vectors.PASSES < needed[5] < needed[7]
    assert near_vectors.passes_needed(10**5, spread=0.5) > needed[5]


def test_near_vectors_meet_across_partition_borders(spark, monkeypatch):
    # With a single pass, only windows that cross the borders can bring all of these equal directions together.
    monkeypatch.setattr(near_vectors, "PASSES", 1)
    monkeypatch.setattr(near_vectors, "passes_needed", lambda count, spread: 1)
    rows = [(k, [1.0, 1.0 + k / 10_000, 1.0]) for k in range(400)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for partitions in (5, 40):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = near_vectors.near_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
            assert {(r.component_id, r.n_links) for r in found} == {(0, 399)}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_main_text_drops_furniture_and_repeated_branches(spark):
    page = "<head><title>T</title></head><nav>Menu</nav><div class='teaser'>Same on all</div><div><h1>A &amp; {0}</h1><p>Text <b>of</b>\n {0}<p>More{0}</div><footer>F</footer>"
    rows = [(k, "http://a.example/x", page.format(k)) for k in range(12)] + [(20, None, None), (21, "", "<p>one<script>no</script> two<!-- x")]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "A & 3 Text of 3 More3" and found[20] == "" and found[21] == "one two"


def test_sentence_pieces_holds_few_texts_at_a_time():
    batch = pa.RecordBatch.from_pydict({"row": list(range(1000))})
    parts = list(sentence_pieces._few(iter([batch, batch])))
    assert max(p.num_rows for p in parts) <= 64
    assert [r for p in parts for r in p.column("row").to_pylist()] == 2 * list(range(1000))


def test_sentence_pieces_of_repeated_and_missing_ids_stay_apart(documents, tokenizers):
    model = (tokenizers / "piece_bpe_32k.model").read_bytes()
    rows = [(5, "one"), (5, "two words"), (None, "three"), (None, "four"), (6, "the cat, " * 8_000), (6, "the dog, " * 8_000)]
    found = sentence_pieces.decode(sentence_pieces.encode(documents(rows), model), model).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted((i or 0, text) for i, text in rows)


def test_corpus_stages_judge_rows_whose_ids_repeat_or_are_missing(spark, documents, tmp_path, monkeypatch):
    def stage(run, rows):
        return sorted((r.doc_id or 0, r.text) for r in run(spark, documents(rows), str(tmp_path)).collect())

    spark.range(1).write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline.queries, "toxicity_model", lambda docs, labels: None)
    score = F.col("text").contains("nasty").cast("double").alias("score")
    monkeypatch.setattr(corpus_pipeline.toxicity, "score", lambda docs, model, id_col="doc_id": docs.select(id_col, score))
    assert stage(corpus_pipeline.drop_toxic, [(None, "nasty"), (1, "nasty"), (1, "good"), (None, "fine")]) == [(0, "fine"), (1, "good")]

    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (3, "x y"), (3, "other")]
    for run in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert stage(run, rows) == [(3, "other"), (3, "x y"), (7, "a b c d e f")]

    # Addresses made up for the test.
    rows = [(None, "to a@b.example"), (4, "to c@d.example now"), (4, "plain")]
    assert stage(corpus_pipeline.redact_personal_data, rows) == [(0, "to [email]"), (4, "plain"), (4, "to [email] now")]


def test_main_text_outside_an_article_outlives_a_repeated_teaser_inside(spark):
    page = "<body><article><p>Read our offers</article><div><p>Long text {0}</div></body>"
    rows = [(k, f"http://{'small' if k < 3 else 'large'}.example/{k}", page.format(k)) for k in range(15)]
    rows += [(20 + k, "http://copies.example/", page.format(0)) for k in range(2)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Long text {k}" for k in range(15)} | {k: "Read our offers Long text 0" for k in (20, 21)}


@pytest.mark.parametrize(
    "page",
    [
        '<html class="has-header"><body class="no-sidebar"><main id="search"><article class="comments-open"><p>Text</article></main></body>',
        '<head><title>T</title><meta charset="utf-8"><script>"<p>no"</script><body><p>Text</body>',
        "<head><title>T</title></head><body><header>H</header><p>Text<div class=sidebar>S</div></body>",
    ],
)
def test_layout_words_and_an_open_head_leave_the_text(page):
    assert [text for _, furniture, _, text in main_text.blocks(page) if not furniture] == ["Text"]


def test_personal_numbers_beyond_the_base_formats(documents):
    # Contacts and numbers made up for the test.
    texts = [f"phone number: (555) 123-45{k}" for k in range(10, 20)] + [f"ask Ann (555) 987-65{k}" for k in range(10, 12)]
    texts += ["phone +1 (234) 555-0100", "or +1 (234) 555-0101"] + [f"order {k}3456789 was sent from hotel 7654{k}21" for k in range(10, 20)]
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if not s.base] for r in personal_data.find(documents(list(enumerate(texts)))).collect()}
    assert found == {k: [text[text.index("(") :]] if k < 12 else [] for k, text in enumerate(texts)}


@pytest.mark.parametrize("operator", [exact_copies.copy_groups, similar_documents.similar_components, repeated_passages.remove_repeats, personal_data.find])
def test_empty_tables_give_empty_results(documents, operator):
    assert operator(documents([])).count() == 0
