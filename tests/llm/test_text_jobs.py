"""The text corpus operators against brute force, exact round trips and held-out texts; all rows are made up."""

from __future__ import annotations

import itertools
import os
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tiffin import session
from tiffin.llm import chat_format as chats, language_model, packing, token_codes, top_k
from tiffin.llm.contamination import find_leaks
from tiffin.llm.language_model import score_texts
from tiffin.llm.near_duplicates import near_duplicates
from tiffin.llm.packing import in_groups, measured, pack_sequences
from tiffin.llm.page_text import extract_texts, page_blocks
from tiffin.llm.page_trees import parse_page
from tiffin.llm.token_codes import Codes, encode_ids, read_documents, write_tokens
from tiffin.llm.top_k import exact_top_k, integer_vectors
from tiffin.llm.toxicity import fit_toxicity
from tiffin.llm.url_rules import Rule, judge_urls

DOC = "doc_id bigint, text string, source string, score double"


def words(rng, n, vocabulary=4000):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(n))


def docs_of(spark, texts):
    """Documents with an extra column whose name clashes with results."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", 0.5) for i, t in enumerate(texts)], DOC)


def test_url_rules(spark):
    rules = [Rule("allow", "com"), Rule("block", "a.com", "/x/")]
    urls = ["http://A.com/x/1", "http://b.a.com/x/?q", "http://a.com/y", "http://ba.com/x/", None, "a.com/x/", "http://a.org/", ""]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert [r["rule"] for r in sorted(rows)] == ["a.com/x/", "a.com/x/", "com/", "com/", None, None, None, None]
    assert rows[0]["host"] == "a.com"


def test_url_rules_fit_the_host_and_not_the_path(spark):
    rules = [Rule("allow", "com"), Rule("block", "net", "/fr/")]
    urls = ["http://web.archive.org/web/http://site.net/fr/x", "http://a.org/to/b.com/", "http://site.net/fr/x", "http://b.com/site.net/fr/"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert [r["rule"] for r in sorted(rows)] == [None, None, "net/fr/", "com/"]


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "  ", "one two", "ONE two", "one"]
    for _ in range(25):
        base = words(rng, rng.choice([8, 40, 200])).split()
        for _ in range(rng.choice([1, 2, 6])):
            copy = base[:]
            for _ in range(rng.choice([0, 1, 3])):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    check_groups(spark, texts)


@pytest.mark.parametrize("length", [60, 150, 500])
def test_large_group_of_copies_near_the_limit_equals_brute_force(spark, length):
    rng = random.Random(length)
    base, texts = words(rng, length).split(), []
    for _ in range(150):
        copy = base[:rng.randrange(length * 4 // 5, length + 1)] if rng.random() < 0.3 else base[:]
        for _ in range(rng.randrange(1, max(4, length // 15))):
            # Some edits are common to several copies.
            copy[rng.randrange(len(copy))] = f"new{rng.choice([rng.randrange(3), rng.random()])}"
        texts.append(" ".join(copy))
    check_groups(spark, texts)


def test_texts_from_one_template_equal_brute_force(spark):
    rng = random.Random(8)
    template, shared, texts = words(rng, 120), [words(rng, 12) for _ in range(6)], []
    for i in range(150):
        own = " ".join(f"own{i}x{j}" for j in range(rng.randrange(5, 60)))
        texts.append(" ".join([template, *rng.sample(shared, rng.randrange(3)), own]))
    check_groups(spark, texts)


def check_groups(spark, texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = sorted(near_duplicates(docs_of(spark, texts)).collect())
    assert [r["component_id"] for r in rows] == group
    assert [r["n_shingles"] for r in rows] == list(map(len, sets))


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_role_repair_is_cheapest(length):
    def cheapest(roles, state=chats.START):
        return min((s.cost + cheapest(roles[1:], s.state) for s in chats.STEPS[state, roles[0]]), default=0) if roles else 0

    for roles in itertools.product((None, 1, 2, 3), repeat=length):
        steps, state = chats.repair(list(roles)), chats.START
        assert sum(s.cost for s in steps) == cheapest(roles)
        for step in steps:
            for role in (*step.inserted, *(() if step.merged else (step.state,))):
                assert role in chats.LEGAL[state]
                state = role


def test_long_conversation_is_repaired_like_a_short_one(spark, monkeypatch):
    rng = random.Random(5)
    roles = [rng.choice(["user", "assistant", "system", None, "bot"]) for _ in range(5000)]
    rows = [(1, i, role, f"t{i}") for i, role in enumerate(roles)] + [(2, 0, "user", None), (None, None, "user", "x")]
    out = chats.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = out.where("conv_id = 1").orderBy("place").collect()
    costs = {chats.START: 0}
    for role in roles:
        costs = chats._advance(costs, chats.role_of(role))
    whole = "".join(r["rendered"] for r in found)
    turns = [part.split("\n")[0] for part in whole.split("<|im_start|>")[1:]]
    assert len(found) == 5000 and whole.endswith(chats.CLOSED) and whole.count(chats.CLOSED) == len(turns)
    assert all(a != b for a, b in zip(turns, turns[1:])) and "system" not in turns[1:]
    assert out.count() == 5002


def test_leaks_are_found_and_clean_documents_left(spark):
    rng = random.Random(7)
    items = [" ".join(f"b{i}x{rng.randrange(900)}" if rng.random() < 0.5 else words(rng, 1) for _ in range(n))
             for i, n in enumerate([15, 30, 60, 150])]
    reworded = items[1].split()
    reworded[3], reworded[20] = "other", "thing"
    texts = [words(rng, 300) for _ in range(40)]
    texts += [f"{texts[0]} {item} {texts[1]}" for item in items] + [" ".join(reworded), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    rows = find_leaks(docs_of(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in rows) == [(40, 0), (41, 1), (42, 2), (43, 3), (44, 1)]
    assert find_leaks(docs_of(spark, texts), benchmark.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    toxic = [i % 3 == 0 for i in range(600)]
    texts = [words(rng, 60) + (" you " + rng.choice(["grobble", "snarkish"]) + words(rng, 9) if t else "") for t in toxic]
    docs = docs_of(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, F.col("doc_id") % 4 != 2)
    scores = {r["row"]: r["score"] for r in model.score(docs.select(F.col("doc_id").alias("row"), "text")).collect()}
    held = range(2, 600, 4)
    assert np.mean([(scores[i] >= 0.3) == toxic[i] for i in held]) > 0.95
    assert 0 <= scores[600] < 0.3 and scores[601] == scores[600]
    assert fit_toxicity(docs, labels.limit(0)).score(docs.select(F.col("doc_id").alias("row"), "text")).count() == 602


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 8)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [float("nan")] * 8), (302, [None] * 8)]
    table = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = exact_top_k(table.where("vec_id % 50 = 0"), table, 7).collect()
    whole = np.floor(vectors * 1024).astype(int)
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:7]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want


def test_top_k_of_many_small_tiles_and_a_row_without_id(spark, monkeypatch):
    monkeypatch.setattr(top_k, "TILE_BYTES", 1 << 10)
    rows = [(i, [float(i * 7919 % 101), float(i % 3)]) for i in range(3000)] + [(None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = exact_top_k(table, table.where("vec_id < 200 OR vec_id IS NULL"), 3)
    assert found.count() == 9000
    want = sorted((-(2999 * 7919 % 101 * (i * 7919 % 101) + 2999 % 3 * (i % 3)), i) for i in range(200))[:3]
    assert [(-r["score"], r["vec_id"]) for r in found.where("query_id = 2999").orderBy("rank").collect()] == want


def test_context_counts_are_added_up_in_blocks(spark, monkeypatch):
    count, found = language_model._count_bits, []
    monkeypatch.setattr(language_model, "_count_bits", lambda *args: found.append(count(*args)) or found[0])
    score_texts(docs_of(spark, ["one two three two", "two one", "held out"]), F.col("doc_id") < 2)
    blocks = found[0].orderBy("block").toPandas()
    tables = np.stack(blocks["counts"]).reshape(len(language_model.FIRST_WEIGHTS), -1)
    # Every bit of a training word's code is counted once in each table.
    assert len(blocks) == 4096 and len(set(tables.sum(axis=1))) == 1 and tables.sum() > 0


def test_chunks_of_texts_are_not_read_together(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 100)
    kept = {}

    def materialize(df, name, **options):
        kept[name] = session.materialize(df, name, **options)
        return kept[name]

    monkeypatch.setattr(language_model, "materialize", materialize)
    texts = docs_of(spark, ["one two three four five"] * 40).coalesce(1)
    assert score_texts(texts, F.lit(True)).where("n_known = 6").count() == 40
    chunks = kept["chunks"]
    assert len(chunks.inputFiles()) == chunks.count() > 1


def test_text_probabilities(spark):
    rng = random.Random(11)
    texts = [words(rng, 300) for _ in range(200)] + [None, "", "Never seen"]
    rows = sorted(score_texts(docs_of(spark, texts), F.col("doc_id") % 10 != 0).collect())
    counts, split = {}, [[*(t or "").lower().split(), None] for t in texts]
    for i, tokens in enumerate(split):
        for token in tokens if i % 10 else ():
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    for row, tokens in zip(rows, split):
        base = sum(np.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert [r["held_out"] for r in rows[:11]] == [True] + [False] * 9 + [True]
    assert score_texts(docs_of(spark, texts).limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def letters(tmp_path_factory):
    """A tokenizer file that gives every letter and digit an id of its own."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.BPE({c: i for i, c in enumerate("\x01" + string.ascii_lowercase + string.digits)}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    path = str(tmp_path_factory.mktemp("tokenizer") / "letters.json")
    tokenizer.save(path)
    return path


def test_packing_measures_documents_in_token_ids(spark, letters):
    docs = docs_of(spark, ["a" * 1300, "two words", "", None])
    assert [r["tokens"] for r in measured(docs, letters).orderBy("doc_id").collect()] == [1301, 9, 1, 1]
    pieces = pack_sequences(measured(docs, letters), 512).where("doc_id = 0").orderBy("piece").collect()
    assert [(r["start"], r["length"]) for r in pieces] == [(0, 512), (512, 512), (1024, 277)]


def test_packing_places_every_token_once_without_conflicts(spark, letters):
    rng = random.Random(13)
    docs = docs_of(spark, [words(rng, rng.choice([1, 50, 300, 900])) for _ in range(200)] + [None])
    rows = pack_sequences(measured(docs, letters), 512).collect()
    tokens = {r["doc_id"]: r["tokens"] for r in measured(docs, letters).collect()}
    held, sources = {}, {}
    for r in rows:
        held.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        sources.setdefault(r["sequence_id"], []).append((r["position"], r["length"], r["doc_id"] % 3))
    assert {d: sum(n for _, n in pieces) for d, pieces in held.items()} == tokens
    for pieces in sources.values():
        pieces.sort()
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(pieces, pieces[1:])) and sum(p[1] for p in pieces) <= 512
        assert len({p[2] for p in pieces}) == len(pieces)


def test_near_copies_never_share_a_sequence(spark, letters):
    text = words(random.Random(17), 60)
    rows = [(0, text, "a"), (1, f"{text} more", "b"), (None, f"other {text}", "c"), (1, "short", "d"), (2, "", "e"), (3, None, "f")]
    docs = in_groups(spark.createDataFrame(rows, "doc_id long, text string, source string"), letters)
    cluster = {r["source"]: r["cluster"] for r in docs.collect()}
    assert len(cluster) == 6 and cluster["a"] == cluster["b"] == cluster["c"] and len(set(cluster.values())) == 4
    packed = pack_sequences(docs, 2048).collect()
    assert len(packed) == 6 and len({r["sequence_id"] for r in packed if r["length"] > 100}) == 3


def test_grouping_before_packing_stores_only_texts_that_may_have_near_copies(spark, letters, monkeypatch):
    stored = []

    def materialize(df, name, **options):
        stored.append(session.materialize(df, name, **options))
        return stored[-1]

    monkeypatch.setattr(packing, "materialize", materialize)
    monkeypatch.setattr("tiffin.llm.near_duplicates.materialize", materialize)
    alone = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(20)]
    docs = in_groups(docs_of(spark, [*alone, "a b c d e f g h", "a b c d e f g h i"]), letters)
    assert docs.select("cluster").distinct().count() == 21
    assert sum(table.count() for table in stored if "text" in table.columns) == 2


def test_token_counts_equal_encoding(tmp_path, monkeypatch):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    vocabulary = [*"\x01abcdeno<|>,.'", "on", "one"]
    tokenizer = Tokenizer(models.BPE({c: i for i, c in enumerate(vocabulary)}, [("o", "n"), ("on", "e")]))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Punctuation()])
    tokenizer.add_special_tokens(["<|end|>"])
    tokenizer.save(str(tmp_path / "words.json"))
    texts = ["One one, ONE.", "<|end|> one", "<|END|> one,one", "one" * 2000, "", None, " don  ", "one <", "|end|>", "bacon 'n"]
    monkeypatch.setattr(token_codes, "COUNTED_WORDS", 3)
    counts = token_codes.TokenCounts(str(tmp_path / "words.json"))
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]
    for _ in range(3):
        assert packing._measure(pa.array(texts), counts)[0].tolist() == expected
        assert [int(packing._measure(pa.array([t], pa.string()), counts)[0][0]) for t in texts] == expected


def test_codes_give_every_id_at_random():
    ids = np.array([0, 255, 256, 65535, 65536, 2 ** 32 - 1] * 300 + [7], np.uint32)
    codes = Codes(encode_ids(ids))
    assert [codes[i] for i in range(len(ids))] == ids.tolist() and (codes.all() == ids).all()
    assert len(Codes(encode_ids(np.array([], np.uint32))).all()) == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_stored_tokens_equal_plain_encoding(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Hello, World!!", None, "", "été 3 \x01   don't　stop", "a" * 5000, "<|endoftext|> x", "日本 語 z"]
    write_tokens(docs_of(spark, texts), str(tmp_path / "codes"))
    start = 0
    for row, text in zip(read_documents(spark, str(tmp_path / "codes")).orderBy("doc_id").collect(), texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_words_are_encoded_apart_from_punctuation():
    tokenizer = token_codes.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["stone stone% (stone)*** stone/stone", "it's don't. <|endoftext|>Stone"]
    for text, ids in zip(texts, tokenizer.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert [word for word in tokenizer.known if b"stone" in word] == [b"stone"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_old_words_are_forgotten():
    tokenizer = token_codes.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in (" ".join(f"{i:x}" for i in range(200_000)), "new"):
        list(tokenizer.encode([text]))
    assert list(tokenizer.known) == [b"new"]


def test_page_texts(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav><div class='cookie-notice'>"
            "We use cookies</div>{}<footer>x</footer></body></html>")
    article = "<article><h1>Title {0}</h1><p>Some <b>bold</b>\n text {0} &amp; more<br>line<p>Second</p><p>Follow our channel</p></article>"
    rows = [(i, f"http://h.com/{i}", page.format(article.format(i))) for i in range(20)]
    rows += [(20, None, None), (21, "x", ""), (22, "http://one.org/", page.format("<div>Plain <i>body</i></div><form>Name</form>"))]
    got = {r["page_id"]: r for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[22]["text"] == "Plain body" and got[20]["text"] == got[21]["text"] == "" and len(got) == 23
    assert got[3]["text"].startswith("Title 3\nSome bold text 3 & more line")
    assert "Follow our channel" not in got[3]["text"]  # the same on every page of the host


def nested(depth, inner):
    return "<div>" * depth + inner + "</div>" * depth


@pytest.mark.parametrize("page, text", [
    ("<article><p>Long story</p><div class='related-work'>Work</div><section id='search'>Search</section>"
     "<p class='share-price'>Price</p><div class='share-buttons'>Share</div></article>", "Long story\nWork\nSearch\nPrice"),
    ("<p title=it's>Hello</p><p data-a='>'>there</p>", "Hello\nthere"),
    (nested(150, "<p>One</p>Two<nav><ul><li>Menu</li></ul></nav><div class='comments'><p>Reader</p></div><p>Three</p>"), "One\nTwo\nThree"),
    ("<div class='has-sidebar'><article><p>Long story</p></article></div><div class='sidebar'>Links</div>", "Long story"),
    ("<div class='content-sidebar-wrap'><main><p>Long story</p></main><div class='sidebar'>Links</div></div>", "Long story"),
    ("<form id='search'><article><p>Long story</p><div class='share'>Share</div></article></form>", "Long story"),
    ("<div class='no-comments'><p>Long story</p></div>", "Long story"),
    ("<div><p>Long story</p></div><div class='sidebar'><article>Teaser</article></div>", "Long story"),
    ("<article><p>Long story</p></article><div class='related'><article>Other</article></div>", "Long story"),
])
def test_elements_around_the_article_are_read(page, text):
    assert "\n".join(page_blocks(parse_page(f"<html><body>{page}</body></html>"))) == text
