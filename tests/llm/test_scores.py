"""Classifiers, language model, fingerprints, mixing and page extraction on made-up rows."""

from __future__ import annotations

import random

import pytest

from churnlens.llm import fingerprints, language_model, main_text, mixing, quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; every fifth is bad: insults for toxicity, shouting for quality."""
    pick = random.Random(1)

    def word() -> str:
        return "".join(pick.choice(["an", "er", "ti", "on", "sh", "ly"]) for _ in range(pick.randrange(1, 5)))

    rows = []
    for i in range(300):
        words = [word() for _ in range(60)]
        bad = i % 5 == 0
        if bad:
            words[pick.randrange(60)], words[pick.randrange(60)] = "moronic", "moron"
        shouted = [w.upper() + "!!" for w in words] if bad else words
        rows.append((i, " ".join(words), " ".join(shouted), int(bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, shouted string, toxic int").cache()


def test_toxicity_on_held_out_rows(labelled, odd_docs, no_docs):
    train, rest = labelled.where("doc_id < 200"), labelled.where("doc_id >= 200")
    model = toxicity.fit_toxicity(train.select("doc_id", "text"), train.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(rest, model).join(rest, "doc_id").collect()
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored) >= 97
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd_docs, model).collect())
    assert toxicity.drop_toxic_documents(odd_docs, model).columns == odd_docs.columns
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_toxicity_without_insults(spark):
    """Toxic documents that share only the start of a few words, never a whole word."""
    pick = random.Random(6)

    def word(start: str = "") -> str:
        return start + "".join(pick.choice(["an", "er", "ti", "on", "sh", "ly", "mo", "ka"]) for _ in range(pick.randrange(2, 6)))

    # Made-up texts: three of a hundred words start alike in toxic ones, and one in a thousand elsewhere.
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        words = [word("gruxel" if pick.random() < 0.001 else "") for _ in range(97)] + [word("gruxel" if toxic else "") for _ in range(3)]
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    train, rest = docs.where("doc_id < 600"), docs.where("doc_id >= 600")
    model = toxicity.fit_toxicity(train.select("doc_id", "text"), train.select("doc_id", "toxic"))
    found = {r["doc_id"] for r in toxicity.score_toxicity(rest, model).where("score >= 0.5").collect()}
    assert sum(i in found for i in range(600, 900, 3)) >= 95
    assert sum(i % 3 > 0 for i in found) <= 5


def test_quality_on_held_out_rows(labelled, odd_docs, no_docs):
    docs = labelled.selectExpr("doc_id", "shouted AS text", "1 - toxic AS quality")
    train, rest = docs.where("doc_id < 200"), docs.where("doc_id >= 200")
    trees = quality.fit_quality(train.drop("quality"), train.select("doc_id", "quality"))
    scored = quality.score_quality(rest, trees).join(rest, "doc_id").collect()
    assert sum((r["score"] >= 0.3) == bool(r["quality"]) for r in scored) >= 97
    assert quality.keep_good_documents(rest, trees).count() == 80
    assert quality.score_quality(odd_docs, trees).count() == odd_docs.count()
    assert quality.score_quality(no_docs, trees).count() == 0


def test_language_model_splits_and_learns(labelled, odd_docs):
    docs = labelled.selectExpr("doc_id", "text", "doc_id < 200 AS learn")
    whole = {r["doc_id"]: r for r in language_model.score_documents(docs).collect()}
    split = {r["doc_id"]: r for r in language_model.score_documents(docs, table_entries=500).collect()}
    for i, row in whole.items():
        assert row["score"] == pytest.approx(split[i]["score"]) and row["base_score"] == pytest.approx(split[i]["base_score"])
        assert (row["n_tokens"], row["n_known"]) == (61, split[i]["n_known"])
        assert 0 < row["bits_per_byte"] < 3
    odd = language_model.score_documents(odd_docs.selectExpr("doc_id", "text", "doc_id < 5 AS learn")).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in odd} == {0: 13, 1: 13, 2: 1, 3: 1, 4: 1, 5: 2, 6: 9, 7: 3002}


def test_language_model_does_not_depend_on_file_splits(spark):
    pick = random.Random(8)
    keys = {int.from_bytes(bytes(pick.choice(b"abcd") for _ in range(6)), "big") for _ in range(6000)}
    runs = spark.createDataFrame([(k, pick.randrange(1, 9)) for k in sorted(keys)], "key long, n long")
    whole = dict(map(tuple, language_model.fit_runs(runs).collect()))
    # Stored files get many row groups, each read by a task of its own.
    small = {"parquet.block.size": "2048", "parquet.page.size": "512", "spark.sql.files.maxPartitionBytes": "2048", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name, None) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        split = dict(map(tuple, language_model.fit_runs(runs).collect()))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert split == pytest.approx(whole)


def test_fingerprints(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(odd_docs).collect()}
    assert rows[0]["prints"] == rows[1]["prints"] and rows[0]["prints"] and rows[3]["prints"] == []
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for i, row in rows.items():
        half, following = len(texts[i]) // 2, texts[i - 1 if i else 7]
        assert row["edited"] == texts[i][: len(texts[i]) - half] + following[:half]
    assert rows[1]["near_next"] == 1.0
    assert fingerprints.fingerprint_edits(no_docs).count() == 0


def test_every_window_keeps_its_smallest_hash(spark):
    pick = random.Random(2)
    text = " ".join(str(pick.randrange(4)) for _ in range(200))  # few words, so many ties
    df = spark.createDataFrame([(text,)], "text string")
    kept = fingerprints.with_prints(df, "text", "p").select(fingerprints.print_positions("p"), fingerprints.print_hashes("p")).first()
    positions = kept[0]
    assert positions == sorted(positions) and positions[0] < fingerprints.WINDOW
    assert all(b - a <= fingerprints.WINDOW for a, b in zip(positions, positions[1:]))
    assert positions[-1] >= 200 - fingerprints.WINDOW


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    pick = random.Random(4)
    rows = [(i, "w " * pick.randrange(1, 60), pick.choice(["a", "b", "c", None])) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix_table(docs).collect()
    by_source = {}
    for r in taken:
        assert r["taken"] <= 2 * r["size"]
        own = by_source.setdefault((r["target"], r["source_size"]), [0])
        own[0] += r["taken"]
    total = sum(size for _, size in by_source)
    assert sum(target for target, _ in by_source) == pytest.approx(1.5 * total)
    assert all(abs(words[0] - target) <= 5 for (target, _), words in by_source.items())
    assert sorted(map(tuple, taken)) == sorted(map(tuple, mixing.mix_table(docs).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["times"] for r in taken)
    assert mixing.mix_table(odd_docs).count() == odd_docs.count() and mixing.mix_table(no_docs).count() == 0


def test_mix_equals_a_plain_walk_down_the_ranking(spark):
    pick = random.Random(6)
    docs = spark.createDataFrame([(i, "w " * pick.choice([3, 40, 2000]), "s") for i in range(900)], "doc_id long, text string, source string")
    drawn = []
    for seed in range(3):
        rows = mixing.sized(docs, seed).collect()
        total = sum(r["size"] for r in rows)
        gap, expected, left = total * 0.3, set(), []
        for r in sorted(rows, key=lambda r: (r["u"], r["size"])):
            if r["size"] <= gap:
                gap -= r["size"]
                expected.add(r["doc_id"])
            else:
                left.append(r)
        # One more document may bring the words closer to the target.
        closer = min(left, key=lambda r: (abs(r["size"] - gap), r["u"]))
        if abs(closer["size"] - gap) < gap:
            expected.add(closer["doc_id"])
        taken = {r["doc_id"] for r in mixing.mix_table(docs, seed, weights=(1,), share=0.3).collect() if r["times"]}
        assert taken == expected
        drawn += [r["size"] for r in rows if r["doc_id"] in taken]
    # Long documents are the likelier ones.
    assert drawn.count(2000) > 1.5 * drawn.count(3)


def test_mix_passes_over_a_long_document(spark):
    """Half of each source is wanted; one of its documents is nearly as long as all others together."""
    pick = random.Random(7)
    rows = [(i, "w " * (20_000 if i < 20 else pick.randrange(80, 120)), f"s{i % 20}") for i in range(5020)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = {}
    for r in mixing.mix_table(docs, weights=(1,), share=0.5).collect():
        own = words.setdefault((r["target"], r["source_size"]), [0])
        own[0] += r["taken"]
    assert len(words) == 20
    assert max(abs(own[0] - target) for (target, _), own in words.items()) <= 60


def test_main_text_of_pages(spark):
    # Made-up pages of a host that marks its parts with plain containers.
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><div class=top>Shop Home</div>"
        "<div class='cookie-notice'>We use cookies</div><div class=text><h1>Head {0}</h1><p>One &amp; {0}<br>two<p>Three<b> {0}</b></div>"
        "<div class=comments><p>First!</p></div><footer>&copy; us</footer></body>"
    )
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(6)]
    rows += [(6, None, None), (7, "x", ""), (8, "http://other.example/", "<article><header><h2>A</h2></header>b<form>c</form></article>")]
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Head {i}\n\nOne & {i} two\n\nThree {i}" for i in range(6)} | {6: "", 7: "", 8: "A\n\nb"}


def extracted(spark, rows) -> dict[int, str]:
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}


def test_lines_on_every_article_are_template(spark):
    pick = random.Random(3)

    def sentence(n: int) -> str:
        return " ".join(pick.choice(["river", "stone", "cloud", "meadow", "lantern", "harbour"]) for _ in range(n)) + f" {pick.random()}"

    # Made-up pages: the host's articles end in the same lines; one article stands on twelve pages, and a quote on five.
    sign_up = ["Read more like this", "Join our readers today", "Your address stays with us"]
    copied, quote = [sentence(20) for _ in range(4)], [sentence(12) for _ in range(3)]
    rows, expected = [], {}
    for i in range(60):
        own = copied if i % 5 == 0 else [sentence(20), *(quote if i % 12 == 1 else []), sentence(15)]
        inside = "".join(f"<p>{t}</p>" for t in own) + "<section>" + "".join(f"<p>{t}</p>" for t in sign_up) + "</section>"
        rows.append((i, f"http://a.example/{i}", f"<body><div>Top</div><article>{inside}</article></body>"))
        expected[i] = "\n\n".join(own)
    # Another host repeats one article on all of its pages: that is no template.
    rows += [(i, "http://b.example/", "<article>" + "".join(f"<p>{t}</p>" for t in copied) + "</article>") for i in range(60, 80)]
    expected |= dict.fromkeys(range(60, 80), "\n\n".join(copied))
    assert extracted(spark, rows) == expected


def test_each_layout_has_its_own_main_slot(spark):
    # Made-up pages: a host with articles, and with plain pages of two sections.
    rows, expected = [], {}
    for i in range(40):
        long = f"tale {i} " * 20
        if i % 2:
            page = f"<div class=top>Home</div><article><p>{long}</p></article>"
        else:
            page = f"<div class=top>Home</div><div class=page><div class=lead>{long}</div><div class=rest>{long}end</div></div>"
        rows.append((i, f"http://c.example/{i}", page))
        expected[i] = long.strip() if i % 2 else f"{long.strip()}\n\n{long}end"
    assert extracted(spark, rows) == expected


def test_main_text_of_odd_pages(spark):
    long = "word " * 300_000
    rows = [(1, "http://d.example/", f"<article>{long}</article>"), (1, "http://d.example/", f"<article>{long}</article>"), (2, None, "<p"), (None, "", "plain")]
    pages = spark.createDataFrame([(*r, 1, "x") for r in rows], "page_id long, url string, html string, host int, text string")
    found = main_text.extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted((r["page_id"] or 0, len(r["text"])) for r in found.collect()) == [(0, 5), (1, len(long) - 1), (1, len(long) - 1), (2, 0)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
