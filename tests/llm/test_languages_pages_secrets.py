"""Language identification on held-out texts, page texts and secrets. All texts and credentials are made up for the tests."""

import random
import string
import time

import pytest
from pyspark.sql import functions as F

from paddock.llm.language_id import identify_languages
from paddock.llm.main_text import extract_main_text, main_text
from paddock.llm.secret_scan import candidates, find_secrets, redact_secrets

WORDS = {
    "aa": "tal miro sanu keli poda runi vesta lomi".split(),
    "bb": "xqar zzorg khrul vraxt grokh tzun brakk dhrog".split(),
}


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(3, 80))), lang) for i in range(400) for lang in [rng.choice(["aa", "bb"])]]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 -- 34 !!", None), (903, "TAL MIRO; sanu 77", None), (904, "jwfjw pqyic uuuuiy eeaoo " * 20, None), (905, "tal miro " * 50_000, None)]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")


def test_languages_of_held_out_texts(texts):
    got = {r.doc_id: r for r in identify_languages(texts, use=F.col("doc_id") % 2 == 0).collect()}
    truth = {r.doc_id: r.lang for r in texts.where("doc_id < 400 and doc_id % 2 = 1").collect()}
    assert len(got) == texts.count()
    assert sum(got[i].lang_pred == lang for i, lang in truth.items()) == len(truth)
    assert sum(got[i].accepted for i in truth) == len(truth)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and not got[902].accepted
    assert got[903].lang_pred == "aa" and got[905].lang_pred == "aa" and not got[904].accepted
    assert all(0 <= r.score <= 1 for r in got.values())


def test_a_language_that_no_label_names_is_rejected(spark):
    rng = random.Random(5)
    words = WORDS | {"cc": "talo mirux sanek kelip podar runos vesto lomax".split(), "dd": "oulei aioue euoia iaoue".split()}
    text = lambda lang, n=60: " ".join(rng.choices(words[lang], k=n))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 150 + ["dd"] * 20)]
    rows += [(1000 + i, text("cc"), None) for i in range(50)] + [(2000 + i, text("aa") + " " + text("bb"), None) for i in range(50)] + [(3000 + i, text("dd"), None) for i in range(50)]
    got = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), use=F.lit(True))
    accepted = {r.kind: r.n for r in got.groupBy(F.floor(F.col("doc_id") / 1000).alias("kind")).agg(F.count_if("accepted").alias("n")).collect()}
    assert accepted == {0: 320, 1: 0, 2: 50, 3: 50}


def test_languages_without_any_labelled_row(texts):
    assert {r.lang_pred for r in identify_languages(texts, use=F.lit(False)).collect()} == {"und"}


PARAGRAPH = "Words of a paragraph that goes on for a while, as paragraphs in articles do, and then ends. " * 3
PAGE = f"""<html><head><title>T</title><style>p {{}}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">{PARAGRAPH}</div>
<div id=main><div class=post><h1>Title &amp; more</h1><p>{PARAGRAPH}<p>Short\n  one.<b>Bold<br>x</b><p>{PARAGRAPH}<script>var a = "<p>no</p>";</script>
<form><input><p>Subscribe</p></form><ul><li>first<li>second</ul></div><div class="comments"><p>{PARAGRAPH}</p></div></div>
<aside>{PARAGRAPH}</aside><footer>&copy; {PARAGRAPH}</footer></body></html>"""


def test_main_text_keeps_the_whole_article_and_nothing_else():
    body = PARAGRAPH.strip()
    assert main_text(PAGE).split("\n\n") == ["Title & more", body, "Short one.Bold x", body, "first", "second"]


@pytest.mark.parametrize("inner", ["<section>{}</section>", "<ul><li>{}</ul>", "<blockquote>{}</blockquote>", "<div><section>{}</section></div>"])
@pytest.mark.parametrize("outer", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_text_beside_the_longest_part_of_an_article_stays(inner, outer):
    body = (PARAGRAPH * 5).strip()
    page = "<body><nav>Menu</nav>" + outer.format("<h1>Title</h1><p>Intro</p>" + inner.format(body) + "<p>End") + f"<footer>{PARAGRAPH}</footer></body>"
    assert main_text(page).split("\n\n") == ["Title", "Intro", body, "End"]


@pytest.mark.parametrize("title", [
    '<header class="entry-header"><h1>Title</h1></header>', '<div class="entry-header"><h1>Title</h1></div>',
    '<h1 class="post-header">Title</h1>', '<h1 class="header">Title</h1>', '<p class="related-work">Title</p>', '<p class="lead social-policy">Title</p>',
])
def test_class_names_of_titles_and_paragraphs_do_not_remove_them(title):
    body = PARAGRAPH.strip()
    page = f'<article>{title}<p>{body}</p><p class="advert">Buy</p><div class="social-links"><p>{body}</p></div></article>'
    assert main_text(page).split("\n\n") == ["Title", body]


@pytest.mark.parametrize("page, kept", [
    ('<p>{}<p class="advert">Buy<p>Second', ["Second"]), ('<p>{}</p><ul><li>one<li class="advert">Buy<li>two</ul>', ["one", "two"]),
    ('<p>{}</p><div class="social-history">Kept</div><div class="social-links">Share</div>', ["Kept"]),
])
def test_elements_without_an_end_tag_and_compound_names(page, kept):
    body = PARAGRAPH.strip()
    assert main_text(f"<article>{page.format(body)}</article>").split("\n\n") == [body, *kept]


def test_deeply_nested_pages_take_little_time():
    begun = time.process_time()
    assert main_text("<div>" * 4000 + PARAGRAPH) == PARAGRAPH.strip()
    assert time.process_time() - begun < 1


@pytest.mark.parametrize("html, text", [(None, ""), ("", ""), ("<p>", ""), ("plain", "plain"), ("<p>a &lt; b", "a < b"), ("<nav>x</nav>", ""), ("</div></p>x<", "x<")])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_pages_keep_their_ids(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 5), (1, "u", PAGE, 5), (None, None, None, None)], "page_id long, url string, html string, n_chars int")
    rows = extract_main_text(pages).collect()
    assert len(rows) == 3 and all(r.n_chars == len(r.text) for r in rows) and {r.page_id for r in rows} == {1, None}


def made_up_key(rng, n=40):
    return "".join(rng.choices("0123456789abcdef", k=n))


@pytest.fixture(scope="module")
def leaks(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices(["tal", "mir", "san", "kel", "pod"], k=rng.randint(1, 9)))
    rows, planted = [], {}
    for i in range(300):
        text = " ".join(word() for _ in range(40)) + " " + "".join(rng.choices(string.digits, k=16))
        if i % 5 == 0:
            planted[i] = made_up_key(rng)
            text += f' api_key = "{planted[i]}"; ' + word()
        rows.append((i, text, "clash"))
    return spark.createDataFrame([*rows, (900, None, ""), (901, "", "")], "doc_id long, text string, value string"), planted


def test_secrets_are_found_and_long_words_are_not(leaks):
    docs, planted = leaks
    assert {r.doc_id: r.value for r in find_secrets(docs).collect()} == planted


def test_long_variable_names_name_their_values(spark):
    key = made_up_key(random.Random(1))
    forms = ["AWS_SECRET_ACCESS_KEY={}", 'AWS_SECRET_ACCESS_KEY = "{}"', 'export GITHUB_ACCESS_TOKEN="{}"', 'token = "{}"', "NUMBER_OF_THE_ORDER = {}"]
    docs = spark.createDataFrame([(i, f.format(key)) for i, f in enumerate(forms)], "doc_id long, text string")
    found = candidates(docs, []).where("named = 1").collect()
    assert sorted((r.doc_id, r.value) for r in found) == [(i, key) for i in range(4)]


def test_keys_without_a_name_and_short_passwords_are_found(spark, leaks):
    docs, planted = leaks
    rng = random.Random(2)
    bare = {1001: made_up_key(rng), 1002: made_up_key(rng, 24), 1003: made_up_key(rng, 32)}
    short = {1004: "hunter2!", 1005: "p@ss,w0rd", 1006: "Tr0ub4dor&3"}
    texts = [f"tal mir {bare[1001]} san", f"see https://example.org/{bare[1002]} tal", f"12:30 [{bare[1003]}] kel"]
    texts += [f"password = {short[1004]} san", f'"db_password": "{short[1005]}", tal', f"PASSWD={short[1006]}", "colour = green22 and author: tal1999", "password: string"]
    more = spark.createDataFrame([(1001 + i, t, "clash") for i, t in enumerate(texts)], docs.schema)
    found = {(r.doc_id, r.value) for r in find_secrets(docs.unionByName(more)).collect()}
    assert {(i, v) for i, v in found if i > 1000} >= set(short.items())
    assert {i for i, _ in found if i > 1000} == {*bare, *short}
    assert all(any(bare[i] in v for j, v in found if j == i) for i in bare)
    assert {(i, v) for i, v in found if i < 1000} == set(planted.items())


def test_words_that_only_begin_like_credential_names_name_nothing(spark, leaks):
    docs, planted = leaks
    texts = [
        "Author: https://example.org/2020/05/some-article-slug", "Authors: jean-baptiste-dupont-1999", "authority=department-of-health-2020",
        "Token count: 1234567890123456",
    ]
    more = spark.createDataFrame([(1001 + i, t, "") for i, t in enumerate(texts)], docs.schema)
    assert {r.doc_id for r in find_secrets(docs.unionByName(more)).collect()} == set(planted)


def test_words_around_a_value_tell_keys_from_checksums(spark, leaks):
    docs, planted = leaks
    rng = random.Random(4)
    keys = [made_up_key(rng) for _ in range(6)]
    texts = [f"tal commit {keys[0]} mir", f"checksum: {keys[1]}", f"sha256={keys[2]}", f"token: {keys[3]}", f"client_secret={keys[4]}", "auth: tal/2020/05/mir-san-kel-pod"]
    more = spark.createDataFrame([(1001 + i, t, "") for i, t in enumerate(texts)], docs.schema)
    found = {r.doc_id: r.value for r in find_secrets(docs.unionByName(more)).collect()}
    assert found == planted | {1004: keys[3], 1005: keys[4]}


def test_reviewed_findings_replace_the_drawn_ones(spark, leaks):
    """Reviewers who call numbers secrets, and keys not, get just that."""
    docs, planted = leaks
    reviewed = candidates(docs, []).withColumn("label", F.col("value").rlike("^[0-9]{16}$").cast("double"))
    found = find_secrets(docs, labelled=reviewed).collect()
    assert {r.doc_id for r in found} == set(range(300)) and not {r.value for r in found} & set(planted.values())


def test_redaction_changes_only_the_secrets(leaks):
    docs, planted = leaks
    before = {r.doc_id: r.text for r in docs.collect()}
    after = redact_secrets(docs)
    assert after.columns == docs.columns
    assert {r.doc_id: r.text for r in after.collect()} == {
        i: t.replace(planted[i], "[secret]") if i in planted else t for i, t in before.items()
    }


def test_secrets_without_any_labelled_positive(spark):
    docs = spark.createDataFrame([(1, "talmirsankelpodtalmirsan word")], "doc_id long, text string")
    assert find_secrets(docs).count() == 0 and find_secrets(docs.where("doc_id = 0")).count() == 0
