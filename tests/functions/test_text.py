"""Tests for XML parsing, wiki markup and tokenization. The malformed markup is synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sylvamix.functions import wikitext, words, xml
from tests.support.expressions import assert_maps, evaluate

MARKUP_FRAGMENTS = [
    *"{}[]<>|'= \n\ta/",
    "{{",
    "}}",
    "[[",
    "]]",
    "<!--",
    "-->",
    "<b>",
    "é",
]


def reference_plain_text(text):
    def replace_until_stable(pattern, replacement, text):
        while re.search(pattern, text):
            text = re.sub(pattern, replacement, text)
        return text

    text = re.sub(r"(?s)<!--.*?-->", " ", text)
    text = replace_until_stable(r"\{\{[^{}]*\}\}", " ", text)
    text = re.sub(r"<[A-Za-z/][^<>]*>", " ", text)
    text = replace_until_stable(
        r"\[\[([^\[\]]*)\]\]", lambda link: link[1].split("|")[-1], text
    )
    return " ".join(re.sub(r"'{2,}|={2,}", "", text).split())


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_plain_text_matches_reference_on_random_markup(spark, random):
    texts = [
        "".join(random.choices(MARKUP_FRAGMENTS, k=random.randrange(30)))
        for _ in range(500)
    ]

    assert_maps(
        spark, wikitext.plain_text, {text: reference_plain_text(text) for text in texts}
    )


def test_nesting_has_no_depth_limit(spark):
    cases = {
        "a" + "{{x" * 200 + "}}" * 200 + "b": "a b",
        "[[x|" * 200 + "c" + "]]" * 200: "c",
    }

    assert_maps(spark, wikitext.plain_text, cases)


def test_plain_text_preserves_many_unclosed_comments(spark):
    unclosed = "<!--x" * 200_000

    assert evaluate(spark, wikitext.plain_text, [f"a<!-- -->{unclosed}"]) == [
        f"a {unclosed}"
    ]


def test_rendered_text_preserves_visible_content(spark):
    cases = {
        "== Title ==\n* one\n** two\n\n\n\nText": "Title\n• one\n• two\n\nText",
        'Fact.<ref name="a">Source</ref> More<ref name="a" />.': "Fact. More.",
        "[https://example.org the site] [https://example.org]": "the site",
        "[[File:a.png|thumb|200px|A [[cat|kitten]]]] [[Category:Pets]]": "A kitten",
        '{| class="x"\n|+ Prices\n! Item !! Cost\n|-\n| tea || align="right" | 3\n|}': (
            "Prices\nItem\tCost\ntea\t3"
        ),
        "a&nbsp;b &eacute; &#233; &lt;b&gt; &unknown;": "a b é é <b> &unknown;",
        "{{box|{{inner}}}}'''Bold'''<br/>next__TOC__": "Bold\nnext",
        "#REDIRECT [[Other]]": "Redirect to: Other",
        "a <nowiki>[[x|y]] ''z'' {{t}} &#233;</nowiki> b": "a [[x|y]] ''z'' {{t}} é b",
        "<pre># a  <b>\n* <!-- c --></pre> <math>x^{{2}}</math>": "# a  <b>\n* <!-- c --> x^{{2}}",
        "a<!-- <nowiki>b</nowiki> -->c": "ac",
        "# a\n## b\n#* c\n# d\n## e\n\n# f": "1. a\n1. b\n• c\n2. d\n1. e\n\n1. f",
        "<gallery>\nFile:a.jpg|The [[cap]]\nb.png\n</gallery>": "The cap",
        "Text[[de:Titel]] [[:de:Titel]]": "Text de:Titel",
    }

    assert_maps(spark, wikitext.rendered_text, cases)


@pytest.mark.parametrize(
    ("tag", "expression", "expected"),
    [
        ("ref", wikitext.rendered_text, "x" * 100_000),
        ("nowiki", wikitext.rendered_text, "x" * 100_000),
        ("page", lambda text: xml.spans(text, "page"), []),
        ("text", lambda text: xml.element_text(text, "text"), None),
    ],
    ids=["ref", "nowiki", "page", "text"],
)
def test_unclosed_tags_are_parsed_in_linear_time(spark, tag, expression, expected):
    start_time = time.perf_counter()

    assert evaluate(spark, expression, [f"<{tag}>x" * 100_000]) == [expected]
    assert time.perf_counter() - start_time < 15


def test_element_text_is_decoded_once(spark):
    cases = {
        '<text a="b">x &amp;lt; &#x1F332;\n&#0; & y</text><text>no</text>': "x &lt; 🌲\n&#0; & y",
        '<text deleted="deleted" /><text>later</text>': "",
        "<text>cut <text/>": "",
        "<textual>x</textual><text>cut": None,
        None: None,
    }

    assert_maps(spark, lambda page: xml.element_text(page, "text"), cases)


def test_span_ends_at_next_closing_tag(spark):
    cases = {"x<page>a\n<page>b</page>y</page><page>c": ["<page>a\n<page>b</page>"]}

    assert_maps(spark, lambda text: xml.spans(text, "page"), cases)


def test_tokenization_and_word_detection(spark):
    tokens = ["it", "s", "x2", "a", "b", "e", "t", "Größe", "𠀅𠃄"]
    is_word = {
        "abc": True,
        "ab": False,
        "abc1": False,
        "abc\n": False,
        "𠀅𠃄": False,
        "Фев": True,
    }

    assert_maps(spark, words.tokens, {"it's x2-a_b ét Größe🌲𠀅𠃄": tokens})
    assert_maps(spark, words.is_word, is_word)


def test_sentences_do_not_end_at_initials_or_numbers(spark):
    text = "J. Doe paid 3.50, e.g. cash. Really?! ... Yes"
    expected = ["J. Doe paid 3.50, e.g. cash.", "Really?!", "Yes"]

    assert_maps(spark, words.sentences, {text: expected})
