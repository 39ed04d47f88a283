"""Token counts, piece encoding, licences, page texts and near duplicates."""

import os
import random
import time

import pytest

from tillflow.llm import token_counts
from tillflow.llm.html_text import extract_main_text, main_text
from tillflow.llm.license_templates import LICENSE_TEMPLATES
from tillflow.llm.licenses import FOUND, LicenseScanner, scan_licenses, words_of
from tillflow.llm.pieces import PieceCodec, encode_round_trip
from tillflow.llm.token_counts import WordTokenCounter, count_tokens, read_counts

ODD_TEXTS = [
    None, "", " ", "  ", "a  b", "\n \n", "a \n b", "▁▁x ▁", "\x00é①𝄞", "x" * 3000, "<s> <0x41></s>", "ab" * 500, " lead", "trail  ", "\t\t",
    "def f(x):\n        return   x\n", "日本語テキスト", "ελληνικά русский", "12,345.00", "<|endoftext|> a<|endoftext|>b", "a\u00a0 b", "a\x1c c",
]


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def random_texts(n):
    rng = random.Random(4)
    return ["".join(rng.choice("ab ▁é\n中.,1 thein ▁▁") for _ in range(rng.randrange(60))) for _ in range(n)]


def documents(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, "s", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int, digest string")


def test_pieces_equal_the_library():
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    for text in [t or "" for t in ODD_TEXTS] + random_texts(2000):
        ids = library.encode(text)
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids) == codec.encode_and_decode(text)[1]


def test_texts_without_spaces_are_not_held():
    codec = PieceCodec(tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(3)
    for _ in range(50):
        codec.encode("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000)) + " one two")
    assert set(codec.words) == {"one", "two"} and not codec.words.older


def test_encode_round_trip_rows(spark):
    from hashlib import sha256

    rows = encode_round_trip(documents(spark, [None, "", "a b"]), "doc_id", "text", tokenizer_file("piece_bpe_32k.model")).collect()
    none = sha256(b"").hexdigest()
    assert [tuple(r) for r in rows[:2]] == [(0, 0, none, none), (1, 0, none, none)]
    assert (rows[2].n_tokens, rows[2].decoded_sha256) == (2, sha256(b"a b").hexdigest())


def test_pipeline_returns_what_the_ids_decode_to(spark):
    from hashlib import sha256

    from corpus_pipeline import encode_pieces

    rows = sorted(encode_pieces(spark, documents(spark, [None, "a  b", "one two"]), "").collect())
    codec = PieceCodec(tokenizer_file("piece_bpe_32k.model"))
    assert [r.decoded_sha256 for r in rows] == [sha256(codec.decode(r.ids).encode()).hexdigest() for r in rows]
    assert [r.n_tokens for r in rows] == [len(codec.encode(t)) for t in ("", "a  b", "one two")]


def test_word_counts_equal_the_library():
    from tokenizers import Tokenizer

    definition = tokenizer_file("byte_bpe_50k.json").decode()
    library, counter = Tokenizer.from_str(definition), WordTokenCounter(definition)
    for text in [t or "" for t in ODD_TEXTS] + random_texts(2000):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False)), repr(text)


def test_counts_of_long_words_are_held_up_to_a_number_of_characters(monkeypatch):
    monkeypatch.setattr(token_counts, "MEMO_CHARACTERS", 50_000)
    counter = WordTokenCounter(tokenizer_file("byte_bpe_50k.json").decode())
    for k in range(60):
        counter.count(" ".join(f"{k}-{n}" + "字" * 2000 for n in range(3)))
        assert sum(map(len, counter.by_word)) < 60_000


def test_counts_are_cached_by_text_and_version(spark, scratch):
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    texts = ["one two", None, "", "one two", "three", "one two"]
    run = lambda t: sorted(tuple(r) for r in count_tokens(documents(spark, t), "doc_id", "text", definition, scratch, limit=1).collect())
    assert run(texts) == [(0, 7, 2, True), (1, 0, 0, False), (2, 0, 0, False), (3, 7, 2, True), (4, 5, 1, False), (5, 7, 2, True)]
    folder, = (os.path.join(scratch, f) for f in os.listdir(scratch))
    stored = lambda: spark.read.parquet(folder).count()
    assert stored() == 3
    assert run(["four", *texts])[0] == (0, 4, 1, False) and stored() == 4
    assert run(texts)[4] == (4, 5, 1, False) and stored() == 4
    assert read_counts(spark, folder).count() == 4


def test_license_templates_and_mentions(spark):
    texts = [
        "Released under the MIT License. Also under the MIT license",
        "Licensed under the Apache License, Version 2.0.",
        "licensed under CC-BY-NC 4.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND Jo Doe DISCLAIMS ALL "
        "WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL Jo Doe BE LIABLE "
        "FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
        "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
        "under the GNU General Public License, version 3",
        "under the MIT",
        None,
    ]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts), "doc_id", "text").collect()}
    assert [rows[i].labels for i in range(7)] == ["mit", "apache-2", "cc-by-nc", "isc", "gpl-3", "", ""]
    assert [rows[i].base_labels for i in range(7)] == ["mit", "apache-2", "cc-by-nc", "", "", "", ""]
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word) == (10, 2, 1, 6)
    assert rows[3].score == 1.0 and (rows[6].n_words, rows[6].first_word, rows[6].score) == (0, None, 0.0)
    changed = texts[3].replace("hereby", "not")
    assert scan_licenses(documents(spark, [changed]), "doc_id", "text").first().labels == ""
    changed = texts[3].replace("OR PERFORMANCE OF", "OF")
    assert scan_licenses(documents(spark, [changed]), "doc_id", "text").first().labels == ""


BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""
BSD_LIABILITY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""


@pytest.mark.parametrize("label, terms", [("bsd-2-clause", BSD_CONDITIONS), ("bsd-3-clause", f"{BSD_CONDITIONS} {BSD_NAMES}")])
def test_licenses_are_matched_to_their_last_clause(label, terms):
    scan = lambda text: dict(zip(FOUND.fieldNames(), LicenseScanner({}, LICENSE_TEMPLATES).scan(text)))
    whole = scan(f"{terms} {BSD_LIABILITY}")
    assert (whole["labels"], whole["score"]) == (label, 1.0)
    assert scan(f"{terms} {BSD_LIABILITY}".replace("EVEN IF ADVISED", "UNLESS ADVISED"))["labels"] == ""
    assert scan(f"{terms} {BSD_LIABILITY.partition(', INCLUDING')[0]}")["labels"] == ""


def test_license_words():
    assert words_of("It's MIT-2.0, É\u00a0X") == [b"it", b"s", b"mit", b"2", b"0", "É\u00a0x".encode()]


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
<nav><a href="/">Home</a><a href="/x">More</a></nav><div class="cookie-banner">We use cookies</div>
<article><h1>A &amp; B</h1><p title="1 > 0">One <b>two</b>
 three.</p><div class="ad">Buy now</div><p>Four&nbsp;five<br>six</p><form><label>Mail</label></form></article>
<section class="comments"><p>First comment, rather long, but no part of the text at all</p></section><footer>&copy; us</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "A & B\nOne two three.\nFour five six"
    assert main_text("just text") == "just text"
    assert main_text("<p>open <b>never closed") == "open never closed"
    assert main_text("") == main_text("<nav>Menu</nav>") == main_text("<!-- open") == ""


def test_main_text_keeps_what_stands_around_a_body_element():
    page = "<html><body><div id='page'><nav>Home</nav>%s<div class='sidebar'>Most read</div></div><footer>us</footer></body></html>"
    body = "<div class='body'><div><p>The wind rose to ten during the night and tore down trees.</p></div></div>"
    text = "The wind rose to ten during the night and tore down trees."
    assert main_text(page % f"<article><h1>Storm warning</h1>{body}</article>") == f"Storm warning\n{text}"
    whole = f"<h1>Storm warning</h1><div class='byline'>By Jo</div>{body}<div>Stay in.</div>"
    assert main_text(page % f"<div>Today</div><article>{whole}</article>") == f"Storm warning\nBy Jo\n{text}\nStay in."
    assert main_text(page % f"<div class='entry'>{whole}</div>") == f"Storm warning\nBy Jo\n{text}\nStay in."


TEXT = "<h1>Storm warning</h1><p>The wind turns north after midnight and rises.</p>%s<p>Stay in.</p>"
LINES = "Storm warning\nThe wind turns north after midnight and rises.\n%sStay in."


@pytest.mark.parametrize("name", ["meta-analysis", "social-history", "logo-text", "share-price", "has-sidebar", "entry-header"])
def test_sections_are_judged_by_what_their_class_names_mean(name):
    page = f"<html><body class='with-comments'><nav>Home</nav><article>{TEXT}</article></body></html>"
    assert main_text(page % f"<section class='{name}'>All of it counts.</section>") == LINES % "All of it counts.\n"


def test_main_text_keeps_the_headline_in_a_header():
    page = "<body><header>The Courier</header>%s<header class='%s'><h1>Storm warning</h1></header><p>The wind turns north and rises.</p></%s></body>"
    for tag, name in (("<main>", ""), ("<article>", "header"), ("<div>", "post-header")):
        assert main_text(page % (tag, name, tag[1:-1])) == "Storm warning\nThe wind turns north and rises."


@pytest.mark.parametrize("name", ["toolbar", "disqus", "discussion", "colophon", "comment-list", "siteFooter", "cookie-notice"])
def test_surroundings_are_left_out(name):
    around = f"<div class='{name}'><p>None of this long line, which goes on and on, is part of the text.</p></div>"
    assert main_text(f"<body><article>{TEXT % ''}</article>{around}</body>") == LINES % ""
    assert main_text(f"<body><div id='page'>{around}<div class='entry'>{TEXT % ''}</div>{around}</div></body>") == LINES % ""


def test_surroundings_without_telling_names_are_left_out():
    said = "<div class='x1'><p>I have seen worse, and much more often than that.</p></div>"
    assert main_text(f"<body><article>{TEXT % ''}</article>{said * 3}</body>") == LINES % ""
    menu = "<ul><li><a>Start</a><li><a>Coast</a><li><a>Hills</a></ul>"
    replies = f"<div class='x2'>{said * 3}<form><textarea>Say more</textarea></form></div>"
    page = f"<body><div id='page'>{menu}<div class='entry'>%s</div><h3>More</h3>{menu}{replies}</div></body>"
    assert main_text(page % (TEXT % "<p><a>See the map</a></p>")) == LINES % "See the map\n"


@pytest.mark.parametrize("part", ["<div>x ", "<a><b>x ", "<div class=footer>x ", "<i>x</p></div>", "<div>x<form><textarea></textarea>"])
def test_a_megabyte_of_unclosed_tags_takes_seconds(part):
    started = time.monotonic()
    main_text("<body>" + part * (1_000_000 // len(part)))
    main_text("<body><article>" + part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 30


def test_long_malformed_pages_take_linear_time():
    assert main_text('<a title="x ' * 200_000) == ""
    assert len(main_text("a < b " * 100_000)) == 599_999


def test_main_text_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, "x")], "page_id long, url string, html string, text string")
    rows = sorted(tuple(r) for r in extract_main_text(pages, "page_id", "url", "html").na.fill("-", ["url"]).collect())
    assert rows == [(1, "u", "A & B\nOne two three.\nFour five six", 34)] * 2 + [(2, "-", "", 0)]


def altered(words, changes, rng):
    words = list(words)
    for k in rng.sample(range(len(words)), changes):
        words[k] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def invented():
    rng = random.Random(6)
    return rng, lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
