"""Text chain: tokens, cleaning, stop words and stems, against hand-traced and brute-force values."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.porter_check import stem as plain_stem
from wordweave.functions.stemmer import porter_stem
from wordweave.functions.text import clean_token, clean_words, has_word, split_tokens
from wordweave.operators import text_chain as tc
from wordweave.plans import index_jobs

HAND_TRACED_STEMS = """caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed
agreed:agre disabled:disabl matting:mat mating:mate meeting:meet milling:mill messing:mess
meetings:meet is:is ies:i aed:a eed:eed ion:ion sing:sing happy:happi sky:sky playing:plai
relational:relat rational:ration conditional:condit generalization:gener possibly:possibl
archaeology:archaeolog hopefulness:hope electrical:electr adoption:adopt opinion:opinion
element:element replacement:replac rate:rate cease:ceas controlling:control roll:roll
runs;:runs; dog's:dog' cafés:café wanted:want running:run stars:star planets:planet
orbit:orbit baking:bake bread:bread cakes:cake markets:market traded:trade stocks:stock
rivers:river flowed:flow water:water guitars:guitar songs:song kittens:kitten comets:comet
prices:price floods:flood hopping:hop"""


def _pairs():
    return [tuple(item.rsplit(":", 1)) for item in HAND_TRACED_STEMS.split()]


def test_hand_traced_stems(spark):
    df = spark.createDataFrame(_pairs(), "word string, want string")
    got = df.select("word", "want", porter_stem(F.col("word")).alias("got")).collect()
    assert [(r.word, r.got) for r in got if r.got != r.want] == []


def test_plain_stemmer_agrees_on_hand_traced():
    assert [(w, plain_stem(w)) for w, want in _pairs() if plain_stem(w) != want] == []


def test_stems_match_plain_implementation_on_whole_vocabulary(spark, sf001):
    vocab = index_jobs.stem_vocabulary(spark, sf001).collect()
    assert len(vocab) > 1000
    bad = [(r.word, r.term, plain_stem(r.word)) for r in vocab if r.term != plain_stem(r.word)]
    assert bad == []


def test_edge_words_of_odd_shapes(spark):
    # Made-up words exercising y runs, digits, marks and non-Latin letters.
    words = ["yyy", "byyy", "ayyying", "sayyed", "2011ing", "naïveness", "σοφία", "straße",
             "hopefulnesses", "ab", "a", "", "yelled", "fizzed", "filling", "tanned", "controlled"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.word: r.term for r in df.select("word", porter_stem(F.col("word")).alias("term")).collect()}
    assert got == {w: plain_stem(w) for w in words}


def test_tokens_split_only_on_ascii_blanks(spark):
    text = " a\tb\x0bc\xa0d\fe\r\nf "
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(split_tokens(F.col("t"))).first()[0] == ["a", "b\x0bc\xa0d", "e", "f"]


@pytest.mark.parametrize(
    "token,cleaned",
    [
        ('("Hello"),', 'hello"'),
        ("(((a)))", "(a)"),
        ("end...", "end."),
        ("U.S.", "u.s"),
        ("don't", "don't"),
        ("dogs'", "dogs"),
        ("Why?", "why?"),
        (":a", ":a"),
        (".", ""),
        ("...", ""),
        (")", ""),
        ("....", ""),
        ("))", ""),
        ("İSTANBUL", "i̇stanbul"),
        ("ΟΔΟΣ", "οδος"),
    ],
)
def test_clean_token(spark, token, cleaned):
    df = spark.createDataFrame([(token,)], "t string")
    assert df.select(clean_token(F.col("t"))).first()[0] == cleaned


def test_stop_list_is_exact_and_repeats_do_not_matter(spark):
    # Made-up stop list with padded, upper-case and repeated entries.
    stops = spark.createDataFrame([("the",), (" with",), ("The",), ("the",), ("",)], "word string")
    words = spark.createDataFrame(
        [(1, "the"), (1, "with"), (1, "cat"), (2, "the"), (2, "with")], "doc_id long, word string"
    )
    kept = tc.remove_stop_words(words, tc.read_stop_list(stops))
    assert sorted(map(tuple, kept.collect())) == [(1, "cat"), (1, "with"), (2, "with")]
    hits = {r.word: (r.removed, r.n_docs) for r in tc.stop_word_hits(words, tc.read_stop_list(stops)).collect()}
    assert hits == {"the": (2, 2), " with": (0, 0), "The": (0, 0), "": (0, 0)}


def test_twelve_document_chain(spark):
    # The twelve short documents and six-word stop list of the end-to-end case.
    texts = [
        "The cats are running.", "Stars (and planets) orbit.", "Baking bread, baking cakes.",
        '"Markets" traded stocks.', "Rivers flowed: [water]", "Guitars playing songs",
        "A cat runs; kittens run", "Planets and comets", "Bread needs water", "Stock prices",
        "The river floods", "Songs wanted",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stops = spark.createDataFrame([(w,) for w in "a and are needs the want".split()], "word string")
    occ = tc.text_terms(docs, "text", tc.read_stop_list(stops))
    assert occ.count() == 32
    postings = occ.select("term", "doc_id").distinct()
    assert postings.count() == 31
    assert postings.select("term").distinct().count() == 23
    doc6 = sorted(r.term for r in occ.where("doc_id = 6").collect())
    assert doc6 == sorted(["cat", "runs;", "kitten", "run"])


def test_tokens_without_a_word_are_told_by_their_marks(spark):
    # Made-up tokens of marks and letters, around the four marks that cleaning removes at most.
    tokens = ["".join(t) for n in range(1, 6) for t in itertools.product("(.'a", repeat=n)] + ["\u0130", "..\u03a3.."]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    assert df.where(has_word(F.col("token")) != (clean_token(F.col("token")) != "")).collect() == []


def test_words_of_a_text_equal_its_cleaned_tokens(spark):
    # Made-up texts of marks, gaps and letters with unusual lower-case forms.
    rng = random.Random(3)
    texts = ["".join(rng.choices(".,'\"([:)] \t\n\x0baBΣİß-1", k=rng.randint(0, 30))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in [*texts, "a." * 100_000, None]], "t string")
    each = F.transform(split_tokens(F.col("t")), clean_token)
    assert df.where(~clean_words(F.col("t")).eqNullSafe(each)).count() == 0
