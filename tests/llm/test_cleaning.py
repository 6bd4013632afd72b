"""Benchmark passages, credentials, personal data, page text and the whole pipeline."""

import hashlib
import random
import re
from itertools import combinations

import pytest

import corpus_pipeline
from marketpulse.llm import contextual_pii, page_wrappers, secret_forest, spaced_seeds
from marketpulse.llm.common import read_table, staged

SCHEMA = "doc_id bigint, text string, source string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9))) for _ in range(n))


def test_benchmark_passages_survive_replaced_words(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, 30)) for i in range(8)] + [(8, "too short"), (9, None), (10, "")]
    docs, want = [], set()
    for i in range(8):
        words = items[i][1].upper().split()
        words[12] = words[20] = "replaced"
        docs.append((i, f"{prose(rng, 50)} {' '.join(words)}! {prose(rng, 50)}", "s"))
        want.add((i, i))
    docs += [(20 + i, prose(rng, 200), "s") for i in range(20)] + [(50, None, "s"), (51, "", "s"), (None, items[0][1], "s")]
    got = spaced_seeds.benchmark_overlaps(spark.createDataFrame(docs, SCHEMA), "doc_id", "text",
                                          spark.createDataFrame(items, "item_id bigint, text string"), "item_id", "text")
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want | {(None, 0)}


def test_words_hash_alike_wherever_they_stand():
    rng = random.Random(1)
    words = prose(rng, 50).split()
    alone = [int(spaced_seeds.word_hashes(w)[0]) for w in words]
    assert spaced_seeds.word_hashes("; ".join(words).upper()).tolist() == alone


def test_secrets_are_found_and_masked(spark):
    rng = random.Random(2)  # every credential here is made up for the test
    docs, secrets = [], {}
    for i in range(120):
        value = "".join(rng.choices("0123456789abcdef", k=32))
        kind = i % 4
        body = (f'token = "{value}"', f"password={value}", "order 4155456180455077 shipped",
                "internationalisationAndMORE words")[kind]
        docs.append((i, f"{prose(rng, 20)} {body} {prose(rng, 5)}", "app/config.yaml"))
        if kind < 2:
            secrets[i] = value
    docs += [(200, None, None), (201, "", None)]
    docs = spark.createDataFrame(docs, SCHEMA)
    words = spark.createDataFrame([("and",), ("words",), ("more",)], "word string")
    found = secret_forest.find_secrets(docs, "doc_id", "text", "source", words)
    assert {r.doc_id: r.value for r in found.collect()} == secrets
    clean = {r.doc_id: r.text for r in secret_forest.redact(docs, "doc_id", "text", found).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert clean == {k: t.replace(secrets[k], "[secret]") if k in secrets else t for k, t in before.items()}


def test_documents_without_a_key_are_masked(spark, roots):
    rng = random.Random(3)  # every credential here is made up for the test
    values = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]
    rows = [(None if i % 2 else 7, f'{prose(rng, 9)} token = "{v}" {prose(rng, 3)}', "en", "s", 1) for i, v in enumerate(values)]
    rows += [(None, f"{prose(rng, 9)} order 4155456180455077 {values[0]}0", "en", "s", 1), (None, None, "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    got = corpus_pipeline.mask_secrets(spark, docs, roots["sf0.001"]).collect()
    texts = sorted(r.text for r in got if r.text and "token" in r.text)
    assert len(got) == len(rows)
    assert texts == sorted(t.replace(v, "[secret]") for (_, t, *_), v in zip(rows, values, strict=False))
    one = docs.where("doc_id is null").limit(1)
    found = one.selectExpr("doc_id", "substring_index(text, ' ', 1) value")
    assert secret_forest.redact(one, "doc_id", "text", found).first().text.startswith("[secret]")


def test_rare_secrets_train_the_forest(spark):
    rng = random.Random(4)  # every credential here is made up for the test
    values = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(12)]
    docs = [(i, f'{prose(rng, 5)} {"token =" if i < 8 else "the token"} "{v}" {prose(rng, 5)}', "s") for i, v in enumerate(values)]
    docs += [(100 + i, f"{prose(rng, 5)} {rng.randrange(10 ** 17, 10 ** 18)} {prose(rng, 5)}", "s") for i in range(3000)]
    found = secret_forest.find_secrets(spark.createDataFrame(docs, SCHEMA), "doc_id", "text", "source",
                                       spark.createDataFrame([("and",)], "word string"), training_rows=40)
    assert {r.doc_id: r.value for r in found.collect()} == dict(enumerate(values))


def test_whole_values_behind_a_secrets_name(spark):
    rng = random.Random(6)  # every credential here is made up for the test
    bodies = {0: ('password = "hunter2"', "hunter2"), 1: ("DB_PASSWORD=p@ss!w0rd.x, then", "p@ss!w0rd.x"),
              2: ('{"pwd": "a1 b\\"c$2", "user": "bob"}', 'a1 b\\"c$2'), 3: ("?api_key=k9.Z!7&user=bob", "k9.Z!7"),
              4: ("passwd: 'x\\Ey#1'", "x\\Ey#1"), 5: (r'{\"secret\": \"s3cr.et\"}', "s3cr.et")}
    docs = [(i, f"{prose(rng, 9)} {body} {prose(rng, 5)}", "s") for i, (body, _) in bodies.items()]
    docs += [(10 + i, f'{prose(rng, 9)} token = "{rng.randbytes(20).hex()}" {prose(rng, 5)}', "s") for i in range(20)]
    plain = ["order 4155456180455077 shipped", "max_tokens = 4096", "token = os.environ['TOKEN1']", "internationalisationAndMORE"]
    docs += [(100 + i, f"{prose(rng, 9)} {plain[i % 4]} {prose(rng, 5)}", "s") for i in range(80)]
    docs = spark.createDataFrame(docs, SCHEMA)
    found = secret_forest.find_secrets(docs, "doc_id", "text", "source", spark.createDataFrame([("more",)], "word string"))
    got = {r.doc_id: r.value for r in found.collect()}
    assert {k: v for k, v in got.items() if k < 10} == {k: v for k, (_, v) in bodies.items()}
    assert set(got) == set(range(6)) | set(range(10, 30))
    clean = {r.doc_id: r.text for r in secret_forest.redact(docs, "doc_id", "text", found).collect()}
    assert all(body.replace(value, "[secret]") in clean[i] for i, (body, value) in bodies.items())
    word = spark.createDataFrame([(1, "an ant, an $1", "s")], SCHEMA)
    assert secret_forest.redact(word, "doc_id", "text", word.selectExpr("doc_id", "'an' value"), "$0").first().text == "$0 ant, $0 $1"


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for rank, (kind, form) in enumerate(BASE.items()):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and contextual_pii.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(out))


def test_personal_data_of_known_form(spark):
    rng = random.Random(4)
    pool = ["a@b.c", "x..y@z-1.co.uk@q.r", "@", "1.2.3.4.5.6.7.8", "256.1.1.1", "010.0.0.255", "4111 1111 1111 1111", "4111-1111",
            "+1 (222) 333-4444", "+12", "1" * 40, " ", "é", "\n", "text", ".", "-", "0" * 16, "+", "5"]
    texts = [None, "", *("".join(rng.choices(pool, k=rng.randint(1, 14))) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in contextual_pii.personal_data(docs, "doc_id", "text").collect()}
    for i, text in enumerate(texts):
        want = plain_spans(text or "")
        assert rows[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert [rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone] == [want.count(f"{k}:") for k in BASE]
        assert set(filter(None, want.split(","))) <= set(rows[i].spans.split(","))


def test_contexts_reveal_other_identifiers(spark):
    docs = [(i, f"write to her mail at person{i}@example.com today", "s") for i in range(30)]
    docs += [(100, "write to her mail at person77(at)example today", "s"), (101, "lot number 12345 arrived", "s")]
    rows = {r.doc_id: r.spans for r in contextual_pii.personal_data(spark.createDataFrame(docs, SCHEMA), "doc_id", "text").collect()}
    assert rows[100] == "email:21:40" and rows[101] == ""


def test_article_text_of_pages(spark):
    page = ('<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li><a href="/">'
            'Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div><article><h1>Title {0}</h1><p>One &amp; <b>two</b>'
            '\n  three {0}<p>Last &lt;p&gt;<script>x("</p>")</script></p><div class="comments"><p>Nice!</p></div></article>'
            '<aside>More</aside><form>Mail <input></form><footer>&copy; Site</footer></body></html>')
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(9)]
    rows += [(20, "https://b.example/", "<div class=content><p>Only this<p>and that"), (21, None, None), (22, "https://a.example/x", ""),
             (23, "https://c.example/", "<nav>Menu</nav><p>No marked article</p><p><a href=/>next</a></p>"), (None, "odd", "<article>Null key</article>")]
    got = {r.page_id: r.text for r in page_wrappers.extract_articles(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"), "page_id", "url", "html").collect()}
    assert all(got[i] == f"Title {i}\nOne & two three {i}\nLast <p>" for i in range(9))
    assert [got[k] for k in (20, 21, 22, 23, None)] == ["Only this\nand that", "", "", "No marked article", "Null key"]


def test_template_text_is_told_from_the_article(spark):
    rng = random.Random(7)
    parts = [[prose(rng, 12) for _ in range(3)] for _ in range(8)]
    page = '<div>Our slogan</div><div><p>{}</p><p><a href="/x">{}</a></p><p>{}</p><p><a href="/">Next</a></p></div><div>(c) Us</div>'
    rows = [(i, f"https://a.example/{i}", page.format(*p)) for i, p in enumerate(parts)]
    rows += [(20 + i, f"https://copies.example/{i}", page.format(*parts[0])) for i in range(3)]
    got = {r.page_id: r.text for r in page_wrappers.extract_articles(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"), "page_id", "url", "html").collect()}
    assert all(got[i] == "\n".join(p) for i, p in enumerate(parts))
    assert all("\n".join(parts[0]) in got[20 + i] for i in range(3))


def test_wrappers_are_learned_from_every_page(spark):
    """One page in 200 has plain text where the others have a linked line; 150 pages are edited copies of one article."""
    rng = random.Random(8)
    page = '<div class="text-{}"><p>{}</p><p>{}</p><p>{}</p></div><div class=more>{}</div><div>(c) Us</div>'
    same = [prose(rng, 20) for _ in range(3)]
    parts = [[same[0], f"{same[1]} {i}", same[2]] if i < 150 else [prose(rng, 20) for _ in range(3)] for i in range(400)]
    for plain in (0, 170, 399):
        lines = [f"line {i}" if i == plain else f'<a href="/{i}">line {i}</a>' for i in range(400)]
        rows = [(i, "https://a.example/", page.format(i, *p, line)) for i, (p, line) in enumerate(zip(parts, lines, strict=True))]
        got = page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string"), "page_id", "url", "html")
        assert {r.page_id: r.text for r in got.collect()} == {i: "\n".join([*p, f"line {i}"]) for i, p in enumerate(parts)}


def test_wrapper_expression_marks_repeats_and_options():
    assert page_wrappers.folded(list("abababc")) == ["(a b)+", "c"]
    assert page_wrappers.align(["a", "(b)+", "c"], ["a", "b", "d", "c"]) == ["a", "(b)+", "(d)?", "c"]
    assert page_wrappers.gathered(["a", "(b)+", "(c)?", "b", "d"]) == ["a", "((b)? (c)?)+", "d"]


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_pipeline_stages_keep_the_columns(spark, roots, table):
    if table not in roots:
        pytest.skip("no such table folder")
    docs = first = read_table(spark, roots["sf0.001"], "documents")
    if table == "odd":  # nulls, repeated rows and a column whose name the stages use themselves
        docs = first.union(first.limit(20)).selectExpr("if(doc_id % 50 = 0, null, doc_id) doc_id", "if(doc_id % 7 = 0, null, text) text",
                                                       "lang", "source", "n_chars", "'x' language", "'y' row_key")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, roots["sf0.001"])
        assert kept.dtypes == docs.dtypes and 0 < kept.count() <= docs.count()
        docs = staged(kept, "trial")
    assert corpus_pipeline.STAGES[-1][1](spark, docs, roots["sf0.001"]).where("not restored").count() == 0


def test_every_pair_of_replaced_words_is_met(spark):
    """A made-up ten-word item with any two words replaced is found, and so is a shorter one with one replaced."""
    words = [f"word{c}" for c in "abcdefghij"]
    items = spark.createDataFrame([(n, " ".join(words[:n])) for n in range(7, 11)], "item bigint, body string")
    docs = []
    for n in range(7, 11):
        for bad in combinations(range(n), n // 5):
            docs.append((n, " ".join(f"other{i}" if i in bad else w for i, w in enumerate(words[:n]))))
    rows = spark.createDataFrame([(i, "some text before " + t + " and after", n) for i, (n, t) in enumerate(docs)],
                                 "doc_id bigint, text string, item int")
    found = {(r.doc_id, r.item) for r in spaced_seeds.benchmark_overlaps(rows, "doc_id", "text", items, "item", "body").collect()}
    assert len(docs) == 7 + 8 + 9 + 45 and {(i, n) for i, (n, _) in enumerate(docs)} <= found


def test_values_without_context_are_not_trusted(spark):
    """Made-up addresses alone in their documents, and chains of contexts that reveal one another."""
    docs = [(i, f"person{i}@example.com", "s") for i in range(30)] + [(100, "lot12345", "s"), (101, "2026-03-01", "s")]
    docs += [(1000 + i, f"reach me under mail{i}@example.com", "s") for i in range(200)]
    docs += [(300 + i, f"reach me under user-{i:02}", "s") for i in range(20)] + [(400 + i, f"my handle is user-{i:02}", "s") for i in range(20)]
    docs += [(500, "my handle is user-" + "9" * 300, "s"), (501, "we sold " + "x" * 90 + " user-77", "s")]
    rows = {r.doc_id: r.spans for r in contextual_pii.personal_data(spark.createDataFrame(docs, SCHEMA), "doc_id", "text").collect()}
    assert rows[100] == rows[101] == rows[501] == ""
    assert rows[300] == "email:15:22" and rows[500] == "email:13:318"


def test_names_of_whole_pages_do_not_hide_them(spark):
    page = ('<html><body class="single-post right-sidebar"><main id="sidebar-layout"><article class="post no-comments"><h1>Title {0}</h1>'
            '<section class="side-effects"><p>Effects {0}</p></section><p class="advert">Buy now</p><p hidden>Gone</p>'
            '<p class="lead">End {0}</p></article></main><div class="sidebar">Beside</div></body></html>')
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(8)]
    got = page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string"), "page_id", "url", "html")
    assert {r.page_id: r.text for r in got.collect()} == {i: f"Title {i}\nEffects {i}\nEnd {i}" for i in range(8)}
