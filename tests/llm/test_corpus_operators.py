"""Corpus operators against brute force, round trips and held-out accuracy, with odd rows. All texts here are made up for the tests."""

import collections
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from tablefit.llm import decontaminate, html_text, language, near_dedup, packing, quality_rules, queries, secret_scan, sentence_spans
from tablefit.llm.common import components, corpus_session
from tablefit.session import cut_lineage

SCHEMA = "doc_id bigint, text string, words string, n string"


@pytest.fixture(scope="module", autouse=True)
def corpus_conf(spark):
    corpus_session(spark)


def prose(rng, words, vocabulary=2000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def odd_documents():
    """Near copies, repeated rows, short, empty and null texts, a null id, and columns whose names the operators use themselves."""
    rng = random.Random(1)
    base = prose(rng, 120).split()
    rows = [(1, " ".join(base)), (2, " ".join(base)), (3, "One two"), (4, "one  TWO"), (5, ""), (6, None), (7, " \n "), (8, prose(rng, 4000))]
    for doc_id in range(10, 40):
        edited = list(base)
        for _ in range(rng.randrange(1, 5)):
            edited[rng.randrange(len(edited))] = f"e{rng.randrange(10**6)}"
        rows.append((doc_id, " ".join(edited)))
    rows += [(50 + k, prose(rng, 60)) for k in range(10)] + [(50, rows[-1][1]), (3, "One two"), (None, "no id here"), (None, None)]
    return [(*row, "x", "y") for row in rows]


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rows = [r for r in odd_documents() if r[0] != 50]
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 80).collect()}
    sets = {r[0]: shingles(r[1], 4) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: found[i]["component_id"] for i in sets} == group
    assert all(found[i]["n_shingles"] == len(sets[i]) and found[i]["kept"] == (group[i] == i) for i in sets)
    assert found[None]["kept"] and found[None]["component_id"] is None


def test_texts_of_one_template_are_not_all_compared(spark, monkeypatch):
    """200 texts share 170 words and are 73 % alike; every tenth shares 20 more with the next and is a near duplicate."""
    shared = [f"t{i}" for i in range(170)]
    own = {k: [f"d{k}w{i}" for i in range(30)] for k in range(200)}
    for k in range(0, 200, 10):
        own[k + 1][:20] = own[k][:20]
    compared, confirmed = [], near_dedup._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    documents = spark.createDataFrame([(k, " ".join(shared + words)) for k, words in own.items()], "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(documents, 4, 80).collect()}
    assert found == {k: k - 1 if k % 10 == 1 else k for k in own}
    assert compared[0] <= 42 * 200 and compared[1] <= 20


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 3)]
    found = dict(map(tuple, components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()))
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)}


@pytest.mark.parametrize("operator", ["near", "benchmark", "pack", "spans", "quality", "language"])
def test_empty_tables(spark, operator):
    empty = spark.createDataFrame([], SCHEMA)
    found = {
        "near": lambda: near_dedup.near_duplicates(empty),
        "benchmark": lambda: decontaminate.benchmark_hits(empty, spark.createDataFrame([], "item_id bigint, text string")),
        "pack": lambda: packing.pack_documents(empty),
        "spans": lambda: sentence_spans.without_repeated_passages(empty),
        "quality": lambda: quality_rules.quality_verdicts(empty, spark.createDataFrame([], "doc_id bigint, quality int")),
        "language": lambda: empty.select(language.fit_languages(empty.withColumn("lang", empty.n)).predict("text").alias("lang")),
    }[operator]()
    assert found.count() == 0


def test_benchmark_hits_match_every_window(spark):
    rng = random.Random(2)
    items = [(1, prose(rng, 30)), (2, prose(rng, 12)), (3, "Three short Words"), (4, None), (5, "..."), (6, "lonely6")]
    texts = [(k, prose(rng, 40) + ", " + " ".join(items[k % 2][1].split()[k % 9 : k % 9 + 8 + k % 6]) + "; " + prose(rng, 20)) for k in range(30)]
    texts += [(40, "three  short; words!"), (41, None), (42, ""), (43, "x lonely6"), (44, items[0][1].upper())]
    documents = spark.createDataFrame([(*t, "x", "y") for t in texts], SCHEMA)
    found = decontaminate.benchmark_hits(documents, spark.createDataFrame(items, "item_id bigint, text string")).collect()

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    expected = {}
    for doc_id, text in texts:
        own, hit, which = words(text), set(), set()
        for item, passage in items:
            asked = words(passage)
            size = min(10, len(asked))
            windows = {tuple(asked[k : k + size]) for k in range(len(asked) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    which.add(str(item))
        expected[doc_id] = (len(own), len(hit), sorted(which), bool(hit))
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_packing_returns_every_token_once(spark):
    import tokenizers

    rows = [*odd_documents(), (90, "one<|endoftext|> two  <|endoftext|>", "x", "y")]
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), window=256).toPandas()
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        cuts = range(0, len(ids), 256)
        expected += [(doc_id or -1, at, min(256, len(ids) - at), zlib.crc32(ids[at : at + 256].tobytes()), len(ids)) for at in cuts]
    pieces = found.fillna({"doc_id": -1})[["doc_id", "start", "length", "ids_crc32", "doc_tokens"]].astype("int64")
    assert sorted(map(tuple, pieces.to_numpy().tolist())) == sorted(expected)
    ordered = found.sort_values(["sequence_id", "offset"])
    for _, sequence in ordered.groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= 256
    assert set(found["sequence_id"]) == set(range(found["sequence_id"].nunique()))


def test_packing_plan_leaves_little_padding():
    histogram = np.zeros(2049, np.int64)
    np.add.at(histogram, np.random.default_rng(0).geometric(0.002, 20_000).clip(1, 2047), 1)
    plan = packing.packing_plan(histogram, 2048)
    sequences = int(plan[:, 2].max()) + 1
    assert sequences <= 1.01 * (histogram * np.arange(2049)).sum() / 2048 + 1


def test_secrets_are_found_where_names_say_so():
    text = 'k = "Zx9-Qm2_Lr8+Tp4w"\nclient_secret_key = k\npublic_key = "AAAABBBB1234cccc"\nthe colour: red\npassword: hunter22'
    spans = secret_scan.find_spans(text)
    assert [(text[a:b], kind) for a, kind, b in spans] == [("Zx9-Qm2_Lr8+Tp4w", "literal"), ("password: hunter22", "assign")]
    assert secret_scan.find_spans(None) == secret_scan.find_spans("") == []
    key = "AKIA" + "Q7" * 8
    assert secret_scan.find_spans(f"é {key} {'0a' * 12} {'0a' * 11}") == [(2, "access", 22), (23, "hex", 47)]


def test_typed_assignments_belong_to_the_name():
    def found(text):
        return [text[a:b] for a, kind, b in secret_scan.find_spans(text) if kind == "literal"]

    key = "Zx9-Qm2_Lr8"  # made up for the test
    for kind in ("str", "string", "Optional[str]", "str | None", "dict[str, list[str]]", "Array<string>", "&'static str", "SecretStr", "'str'"):
        assert found(f'db_pwd: {kind} = "{key}"') == [key], kind
        assert found(f'endpoint: {kind} = "api.example.com/v2"\ndb_pwd: {kind} = "{key}"\npassword: {kind} = load()\ndef f(pwd: {kind}): pass') == [key], kind
    assert found(f"pwd:string='{key}'") == found(f"env: db_pwd={key}") == found(f'run: k="{key}"\nclient_pwd = k') == [key]


def test_harmless_settings_are_not_secrets():
    """All lines and keys are made up for the test."""
    harmless = (
        'cache_key = "user-profile-2024-v2"', "sort_key = user.created_at_2024", "key: https://example.com/a1b2c3",
        "The key: well-known-fact-2020", 'cache_key = "9fK2-xQ71_LmPz"', 'key = "settings.theme.dark"', 'public_key = "AAAAB3NzaC1yc2E"',
        'auth_url = "https://login.example.com/v2"', "object_key: images/2024/05/cat.png", 'auth_type = "oauth2-pkce"', "signature: Jane-Doe-1987",
    )
    assert [line for line in harmless if secret_scan.find_spans(line)] == []
    key = "Zx9-Qm2_Lr8Tp4w"
    secret = {
        f'encryption_key = "{key}"': key, f"signing_key: {key}": key, f'k = "{key}"\nuser_pwd = k': key, 'db_pwd => "correct-horse-2020"': "correct-horse-2020",
        f'db_pwd = "a" + "{key}"': f'a" + "{key}', f"pwd = 'ab' .\n  '{key}'": f"ab' .\n  '{key}", f'db_pwd = "sql://app:{key}@db/x"': f"sql://app:{key}@db/x",
    }
    assert {line: [line[a:b] for a, _, b in secret_scan.find_spans(line)] for line in secret} == {line: [span] for line, span in secret.items()}


def test_repeated_passages_keep_their_first_place(spark):
    passage = "The first part is here. A second one follows it.\nThe third closes the passage."
    rows = [(1, f"Own start of one. {passage} Own end."), (2, f"Another start. {passage} Other end."), (3, "Short. Text."), (4, None), (None, passage)]
    found = {r[0]: tuple(r[1:]) for r in sentence_spans.without_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1] == (rows[0][1], 5, 0) and found[3] == ("Short. Text.", 2, 0) and found[4] == ("", 0, 0)
    assert found[2][1:] == (5, 3) and found[2][0].split() == "Another start. Other end.".split()
    assert found[None][0] == passage


def test_repeated_words_are_found_wherever_they_start(spark):
    rng = random.Random(4)
    passages = [prose(rng, 50 + k % 30) for k in range(30)]
    rows = [(k, f"{prose(rng, 5 + k)} {passages[k]} {prose(rng, 20)}") for k in range(30)]
    rows += [(100 + k, f"Start. {prose(rng, 3 + 7 * k % 16)}\n{prose(rng, k % 16)} {passages[k]} {prose(rng, 9)}") for k in range(30)]
    rows += [(200, "la " * 100), (201, prose(rng, 100))]
    found = {r[0]: r for r in sentence_spans.without_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(found[k]["text"] == text and found[k]["n_removed"] == 0 for k, text in rows[:30] + rows[-1:])
    for k in range(30):
        before, after = rows[30 + k][1].split(passages[k])
        left = found[100 + k]["text"]
        assert left.startswith(before) and left.endswith(after) and found[100 + k]["n_removed"] > 0
        assert len(left.split()) <= len((before + after).split()) + 20


def test_only_repeated_passages_are_kept_on_disk(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(sentence_spans, "cut_lineage", lambda df: kept.append(cut_lineage(df)) or kept[-1])
    rng = random.Random(5)
    rows = [(k, prose(rng, 400)) for k in range(20)] + [(20, "One is here. Two is here. Three is here."), (21, "One is here. Two is here. Three is here.")]
    found = sentence_spans.without_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [r["doc_id"] for r in found.where("n_removed > 0").collect()] == [21]
    assert [table.count() for table in kept] == [1, 1]


def test_page_text_leaves_furniture_out():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header><nav><ul><li>Menu</ul></nav>
    <div class="cookie notice">We use cookies, really.</div><article><h1>A &amp; B</h1><p>First  text, with <b>bold</b> words, and more of them.
    <p>Second &eacute;t&eacute;, still part of it.<script>var a = "<p>no</p>";</script></p><aside>Related</aside></article>
    <section id="comments"><p>Nice, very nice, so nice, I say.</p></section><footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page) == "A & B\nFirst text, with bold words, and more of them.\nSecond été, still part of it."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""
    assert html_text.main_text("<div><p>Just, one, line") == "Just, one, line"


def test_page_text_in_wrappers_that_look_like_furniture():
    text = "<p>The article, which is long enough, says this.<p>And then, at last, it ends."
    lines = "The article, which is long enough, says this.\nAnd then, at last, it ends."
    side = "<div class='sidebar'><p>Beside it.</div>"
    for page in (
        f"<html><head><title>T</title></head><body><form action=x><div>{text}</div></form></body></html>",
        f"<html><head><title>T</title><body><div>{text}</div></body></html>",
        f"<html><head><title>T</title>{text}",
        *(f"<body><div class='{name}'><div>{text}</div>{side}</div>" for name in ("content-sidebar-wrap", "with-sidebar", "no-sidebar", "has-comments")),
        f"<body><main><div class='with-sidebar'>{text}</div></main>",
        f"<body><form><article>{text}</article></form>{'<div><p>Teaser, of another page.</div>' * 2}",
        f"<body><article>{text}</article><div id=comments>{'<article><p>Nice, very nice, so nice, I say.</article>' * 9}</div>",
        f"<body><div>{text}</div><div class='cookie consent'>{'<p>We use cookies, really.' * 9}</div>",
    ):
        assert html_text.main_text(page) == lines, page


def test_page_text_beside_the_best_container():
    long = "".join(f"<p>Sentence {k}, with commas, and more of them, to score." for k in range(9))
    page = f"<body><div><a href=/>Home</a> <a href=/b>More</a></div><div>One line of introduction.</div><div><div>{long}</div><h3>Parts</h3><ul><li>One<li>Two</ul></div><pre>x = 1</pre>"
    found = html_text.main_text(page).split("\n")
    assert found == ["One line of introduction.", *(f"Sentence {k}, with commas, and more of them, to score." for k in range(9)), "Parts", "One", "Two", "x = 1"]


def test_page_text_of_odd_markup():
    page = "One <a title=it's>two</a> three, it's four <i>five</i> <a title = 'x > y'>six</a> <b data=\"<p>\">seven</b>"
    assert html_text.main_text(page) == "One two three, it's four five six seven"
    first = "".join(f"<p>Part {k}, with commas, and more of them, to score." for k in range(9))
    page = f"<body><article>{first}</article><article><p>A short second one.</article><article><a href=/>Only a link</a></article></body>"
    assert html_text.main_text(page).split("\n")[-2:] == ["Part 8, with commas, and more of them, to score.", "A short second one."]


@pytest.mark.parametrize("page", ["<div>" * 100_000 + "text", "<b " * 300_000, "<article>" * 50_000 + "text", "<div class=menu><p>a" * 40_000, "<a b='" * 150_000])
def test_page_text_takes_time_in_proportion(page):
    start = time.perf_counter()
    html_text.main_text(page)
    assert time.perf_counter() - start < 5


def test_statistics_of_all_documents_match_brute_force(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    found = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in quality_rules.text_statistics(documents).collect()}
    for doc_id, text in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = collections.Counter(windows)
        repeated = {k + i for k, window in enumerate(windows) if often[window] > 1 for i in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found[doc_id] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)), doc_id


def test_statistics_of_odd_texts(spark):
    texts = [(1, "a b c d e a b c d e f"), (2, None), (3, "x |\nx |\n\n\n"), (4, "q " * 7)]
    found = {r[0]: tuple(r[1:6]) for r in quality_rules.text_statistics(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert found == {1: (11, 11, 0, 0, 10), 2: (0, 0, 0, 0, 0), 3: (4, 4, 2, 1, 0), 4: (7, 7, 0, 0, 7)}


def test_cutoffs_hold_only_with_enough_evidence(spark):
    names = list(quality_rules.CUTOFFS)
    rows = [("many", *(0.0,) * 4)] * 3000 + [("few", *(0.0,) * 4)] * 50 + [("many", 0.4, 0.0, 0.0, 0.0)] * 40
    good = spark.createDataFrame(rows, ["stratum", *names])
    found = {(r["stratum"], r["name"]): r["cutoff"] for r in quality_rules.certified_cutoffs(good).collect()}
    assert found == {("many", n): c[-1] for n, c in quality_rules.CUTOFFS.items()} | {("many", names[0]): 0.5}


def test_bands_with_few_labels_share_the_rules_of_a_neighbour(spark):
    assert quality_rules.joined_bands({"short": 2000, "medium": 2000, "long": 2000}) == {b: b for b in quality_rules.BANDS}
    assert quality_rules.joined_bands({"short": 399, "medium": 4000, "long": 1200}) == {"short": "short+medium", "medium": "short+medium", "long": "long"}
    assert set(quality_rules.joined_bands({"medium": 5}).values()) == {"short+medium+long"}
    rng = random.Random(6)
    rows = [(k, prose(rng, 110 if k % 10 else 20)) for k in range(1500)] + [(2001, " ".join(f"#|{k}|#" for k in range(40)))]
    labels = spark.createDataFrame([(k, 1) for k in range(1500)], "doc_id bigint, quality int")
    found = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string"), labels)
    assert [r["doc_id"] for r in found.where("NOT kept AND NOT base_failed").collect()] == [2001]


def test_language_and_classifiers_on_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).join(documents, "doc_id").where("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = queries.quality_scores(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.9 and found["score"].between(0, 1).all()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_toxic_documents_are_found(spark, data_root, size):
    """Some labels are wrong: those documents hold no toxic word."""
    folder = os.path.join(data_root, size)
    found = queries.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    toxic, predicted = found["toxic"] == 1, found["predicted"] == 1
    assert (toxic & predicted).sum() >= (0.9 if size == "sf0.1" else 0.6) * toxic.sum()
    assert (~toxic & predicted).sum() <= 0.02 * len(found)


def test_texts_without_letters_have_no_language(spark):
    rows = spark.createDataFrame([("en", "the cat and the dog"), ("de", "der Hund und die Katze")], "lang string, text string")
    model = language.fit_languages(rows)
    found = spark.createDataFrame([(None,), ("12 ..",), ("und die Katze",)], "text string").select(model.predict("text").alias("l")).collect()
    assert [r["l"]["lang"] for r in found] == ["und", "und", "de"]


def test_language_stage_keeps_texts_when_no_labels_teach_it(spark):
    import corpus_pipeline

    texts = [(1, "the cat and the dog"), (2, "12 .."), (3, None), (4, "und die Katze"), (5, "")]
    unlabelled = spark.createDataFrame([(*t, None) for t in texts], "doc_id bigint, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, unlabelled, "").collect())) == [(1, texts[0][1], None), (4, texts[3][1], None)]
    held_out = next(k for k in range(10, 99) if zlib.crc32(str(k).encode()) % 3 == 1)
    labelled = unlabelled.unionByName(spark.createDataFrame([(held_out, "the cat and the dog", "en")], unlabelled.schema))
    assert {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, labelled, "").collect()} == {1: "en", 4: "en", held_out: "en"}


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    import corpus_pipeline

    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() < documents.count()
