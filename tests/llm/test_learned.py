"""Main text and toxicity: held-out accuracy and odd input, on text made up for the tests."""

from __future__ import annotations

import random

import pytest

from hexloom.llm import deobfuscate, html_text, toxicity
from hexloom.llm.sample_pages import labelled_pages


def labelled_text(html):
    page = html_text.Page(html)
    holds = [not words & {"labeldrop"} for words in page.words]
    for i in range(1, len(holds)):
        holds[i] &= holds[page.parents[i]]
    return "\n".join(text for node, text in page.blocks if holds[node])


def test_main_text_of_new_pages():
    pages = list(labelled_pages(200, seed=77))
    got = html_text.texts_of(pages, html_text.train())
    assert sum(g == labelled_text(p) for g, p in zip(got, pages)) >= 190


@pytest.mark.parametrize(
    "html, text",
    [
        ("<article><h1>A &amp;amp; B</h1><p>one\n two&nbsp;<b>th</b>ree<br>four<p>five</article>", "A &amp; B\none two three four\nfive"),
        ("<nav><a href=x>Menu</a></nav><article><p>Body text of the page.<script>if (a<b) x()</script><p>More.", "Body text of the page.\nMore."),
        ("<article><p>Story.</p></article><div class='comments'><p>First!</p></div><footer>(c)</footer>", "Story."),
        ("<html><head><title>Only a title</title></head></html>", ""),
        ("", ""),
        (None, ""),
    ],
)
def test_main_text_of_small_pages(spark, html, text):
    pages = spark.createDataFrame([(1, html, "old"), (1, html, "old")], "page_id long, html string, text string")
    assert [r.text for r in html_text.extract_text(pages).collect()] == [text, text]


@pytest.fixture(scope="module")
def corpus():
    """Invented words; "grumbol" and all words that start with "zark" stand for insults."""
    rng = random.Random(4)
    plain = ["".join(rng.choices(["la", "mo", "ri", "ten", "sol", "du", "ga"], k=rng.randint(1, 4))) for _ in range(300)]
    rows = []
    for i in range(600):
        words, toxic = rng.choices(plain, k=rng.randint(3, 80)), i % 5 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["grumbol", "zark" + rng.choice(plain)]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxic_words_are_learned_and_found_when_hidden(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string, toxicity int")
    labels = docs.selectExpr("doc_id", "IF(doc_id = 3, NULL, toxicity) AS toxic").where("doc_id < 450")
    model = toxicity.fit(docs, labels)
    scored = {r.doc_id: r.score for r in docs.select("doc_id", model.scorer()("text").alias("score")).collect()}
    wrong = sum((scored[i] >= toxicity.TOXIC_FROM) != toxic for i, _, toxic in corpus if i >= 450)
    assert wrong <= 3
    hidden = ["you grumb0l", "g r u m b o l !", "GRUMMMBOL", "g-r-u-m-b-o-l", "gr*mbol", None, "", "la mo ri 100 $5"]
    odd = spark.createDataFrame(list(enumerate(hidden)), "doc_id long, text string")
    assert [r.doc_id for r in toxicity.drop_toxic(odd, model).orderBy("doc_id").collect()] == [5, 6, 7]


@pytest.fixture(scope="module")
def decode(spark):
    """Letters counted over a few plain sentences made up for the tests."""
    text = "you are a stupid man and an idiot but the duck had luck and stuck to a truck in the muck he did a stupid thing to an idiot"
    docs = spark.createDataFrame([(1, text)] * 50, "doc_id long, text string")
    return deobfuscate.decoder(deobfuscate.letter_costs(deobfuscate.letter_counts(docs)))


@pytest.mark.parametrize("hidden, word", [("d*ck", "duck"), ("l*ck", "luck"), ("st*p*d", "stupid"), ("i-d-i-o-t", "idiot"), ("i*d*i*o*t", "idiot")])
def test_a_star_in_second_place_stands_for_a_letter(decode, hidden, word):
    assert word in deobfuscate.restored_words(f"he said {hidden}, twice", decode)


@pytest.mark.parametrize(
    "text, word",
    [
        ("you are a s t u p i d man", "stupid"),
        ("1 d 1 o t", "idiot"),
        ("that s t u p ! d man", "stupid"),
        ("s  t  u  p  i  d", "stupid"),
        ("s\tt\nu\tp\ni d.", "stupid"),
        ("y o u   i d i o t", "idiot"),
        ("s t u p i d m a n", "stupid"),
    ],
)
def test_spaced_letters_are_joined_to_words(decode, text, word):
    assert word in deobfuscate.restored_words(text, decode)


@pytest.mark.parametrize("hidden", ["st*p1ddd", "$tup1d$$$", "$tup1d", "!diot", "(!d1ot)", "|diottt"])
def test_words_with_long_ends_or_symbols_in_front_are_restored(decode, hidden):
    assert deobfuscate.restored_words(f"such a {hidden}!", decode) & {"stupid", "idiot"}


def test_nothing_to_learn_gives_one_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, None)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert len({r.toxicity for r in toxicity.score_documents(docs, model).collect()}) == 1
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_letter_costs_are_probabilities(spark):
    docs = spark.createDataFrame([(1, "Été après l'été"), (2, None)], "doc_id long, text string")
    costs = deobfuscate.letter_costs(deobfuscate.letter_counts(docs))
    assert costs.shape == (27, 27, 27)
    assert abs(sum(2.718281828 ** -c for c in costs[5, 20]) - 1) < 1e-6


ARTICLE = "<article>{}<p>Enough words of the story to be told from menus by any reader.</p></article>"


@pytest.mark.parametrize(
    "html, first",
    [
        ("<p>A<script>x < y</script>B <svg><title>t</title><path></svg>c <button>ok</button>d</p>", "AB c d"),
        ("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>", "If x=2 holds."),
        ("<figure><img src=a><figcaption>A caption.</figcaption></figure>", "A caption."),
        ("<p>one<noscript><div>never</div><p>shown</noscript> two</p>", "one two"),
        ("<![x]>text <![CDATA[ y ]]><p>z</p>", "text\nz"),
        ("<p>cut off</p><![endif]", "cut off"),
    ],
)
def test_what_is_not_shown_leaves_blocks_whole(html, first):
    text = html_text.texts_of([ARTICLE.format(html)], html_text.train())[0]
    assert text.startswith(first + "\n") or text == first


def test_any_markup_is_read_in_linear_time():
    rng = random.Random(5)
    bits = ["<", ">", "<!", "<![", "]]>", "<!--", "-->", "<?", "</", "&#x;", "&amp", "&", '"', "'", "=", " ", "p", "script", "<p>", "</p>", "<li>", "<math>"]
    bits += ["<svg", "<title>", "\0", "doctype", "CDATA[", "[", "-", "/", "<table><tr>", "</table>", "<button>", "<a href=", "\n", "é", "<head>", "<body>"]
    pages = ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(5000)]
    assert len(html_text.texts_of(pages, html_text.train())) == len(pages)
    deep = "<div>" * 20_000 + "x" + "</section>" * 20_000 + "</b>" * 20_000
    assert html_text.Page(deep).blocks == [(20_000, "x")]


def test_no_pages(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
