"""Small made-up documents through quality rules, licences, languages, token counts, mixing and packing."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchflow.llm import language_id, licenses, mixing, packing, quality, token_counts
from batchflow.llm.html_text import blocks, main_texts
from batchflow.llm.tokenizing import text_encoder

WORD = r"[^\x20\x09-\x0D]+"
TEXTS = [None, "", " \n\t", "one", "a b c a b c a b c", "x\nx\n\nx \ny", "# * $5 & <b> |", "é ü  ñ", "the end of it. " * 40,
         "\n".join(f"- point {i % 7} of the list" for i in range(60)), "w " * 50_000, "one", "日本語 text ▁ mark", "a  b   c\n d"]
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", 0, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_words int, length int")


def measures(text):
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_equal_plain_python(spark):
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choices("abcd", k=rng.randint(1, 40))) for _ in range(100)]
    rows = quality.judged(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == list(map(measures, texts))
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rows)
    assert not any(r.kept and r.base_failed for r in rows)
    assert quality.judged(documents(spark, [])).count() == 0


# Prose written for this test.
POLISH = ("Rano nad rzeką było cicho i chłodno, a mgła powoli unosiła się znad wody. Stary rybak przygotował łódź, sprawdził sieci "
          "oraz policzył haczyki. Jego wnuczka czekała na brzegu, bo obiecał, że tego dnia pokaże jej wyspę. Droga nie jest długa, "
          "lecz prąd bywa silny. Kiedy słońce przebiło się przez chmury, oboje odbili od pomostu i popłynęli w stronę trzcin, "
          "gdzie zwykle odpoczywają czaple.")
TURKISH = ("Sabah erkenden pazara giden yaşlı kadın, bahçesinde yetiştirdiği domatesleri ve biberleri küçük bir arabaya yükledi. "
           "Yol uzun olduğu için yanına su ile ekmek aldı. Köprüye vardığında komşusu onu bekliyordu; birlikte yürümek her zaman "
           "çok daha keyifliydi. Tezgâhlarını kurdular, müşterilerle sohbet ettiler, öğleden sonra kalan sebzeleri okulun mutfağına "
           "bıraktılar. Akşam eve dönerken gökyüzü kızıla boyanmıştı, bu manzara ikisini de sessizce gülümsetti, rüzgâr hafifledi.")


def test_clean_prose_passes_the_quality_rules_in_other_languages(spark):
    rows = quality.judged(documents(spark, [POLISH, TURKISH])).collect()
    assert [(r.base_failed, r.kept) for r in rows] == [(False, True)] * 2


def test_licences_are_found_in_other_spelling(spark):
    known = spark.createDataFrame([("X-1", "Use of this Licence is free.\n\nNo warranty.")], "license string, text string")
    texts = [None, "", "Copyright (c) 2020 Some One\nuse of THIS license - is free\n\nno warranty!", "use of this license", "No warranty."]
    found = licenses.scanned(documents(spark, texts), known).collect()
    assert {(r.doc_id, r.license, r.unit) for r in found} == {(2, "X-1", "document")}


def test_full_licence_texts_are_found_alone_and_above_code(spark):
    text = lambda name: (licenses.TEXTS / f"{name}.txt").read_text(encoding="utf-8")
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"]
    mit = text("MIT").replace("<year> <copyright holders>", "2020 Some One")
    source = "/*\n" + "".join(f" * {line}\n" for line in mit.splitlines()) + " */\n\nint main() { return 0; }\n"
    terms = text("Apache-2.0").partition("END OF TERMS")[0] + "\n\nAnd more."
    broken = mit.replace("The above", "Some words between.\n\nThe above") + "\n\nint x;"
    docs = documents(spark, [*map(text, names), source, source + "\n" + source, terms, broken])
    found = {(r.doc_id, r.license, r.unit): r.n_units for r in licenses.scanned(docs, licenses.known_licenses(spark)).collect()}
    assert all(found[i, name, "document"] == 1 for i, name in enumerate(names))
    assert found[6, "MIT", "passage"] == 1 and found[7, "MIT", "passage"] == 2 and found[8, "Apache-2.0", "passage"] == 1
    assert not any(doc_id == 9 for doc_id, _, _ in found)


def test_languages_by_rank_order(spark):
    rng = random.Random(2)
    write = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(60))
    rows = [(lang, write(letters)) for lang, letters in {"aa": "abcdefgh", "bb": "efghijkl"}.items() for _ in range(20)]
    known = language_id.profiles(spark.createDataFrame(rows[::2] + [(None, "x y"), ("aa", None)], "lang string, text string"))
    found = language_id.identified(spark.createDataFrame(
        rows[1::2] + [("und", None), ("und", "12 3!")], "lang string, text string"), known).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found) and len(found) == 22


@pytest.mark.parametrize("path", [PIECES, WORDS])
def test_token_counts_equal_the_library(spark, path):
    if path == PIECES:
        from sentencepiece import SentencePieceProcessor
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(path)
        encode = lambda text: library.encode(text, add_special_tokens=False).ids
    texts = TEXTS + ["<s> </s> <unk>", "tab\tand\r\nline", "<|endoftext|> x", "Ünïcödé, it's  don't...", " lead", "trail ", "　wide"]
    rows = token_counts.counted(documents(spark, texts), path, 100).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in rows] == [
        (len((t or "").encode()), len(encode(t or "")), len(encode(t or "")) > 100) for t in texts]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c", None]) if i % 3 else "a", rng.choice([0, 5, 100, 900])) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mixed(docs).collect()
    taken, sizes, targets = Counter(), Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        targets[r.source] = r.target
    assert len(found) == 500 and abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6 and abs(taken[source] - target) <= 1
    assert sorted(map(repr, found)) == sorted(map(repr, mixing.mixed(docs.repartition(7)).collect()))
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_rates_equal_those_of_a_plain_solver(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("aabcdef"), rng.choice([1, 40, 900]), rng.choice([0.1, 0.62, 0.9, 1.0])) for i in range(400)]
    rows += [(400, "g", 5, 0.1), (401, None, 7, 0.5), (402, "a", 0, 0.3)]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, source string, size long, prior double")).collect()
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source and r.size]
        low, high = -50.0, 50.0
        for _ in range(200):
            middle = (low + high) / 2
            total = sum(r.size * min(2.0, r.prior * np.exp(middle)) for r in own)
            low, high = (middle, high) if total < own[0].target else (low, middle)
        assert [r.rate for r in own] == pytest.approx([min(2.0, r.prior * np.exp(high)) for r in own], rel=1e-6)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1


def test_prior_rates_favour_rich_wording(spark):
    texts = [None, "", "one", "a a a a", "a b c d", "a b a b"]
    rows = documents(spark, texts).select(mixing.richness(F.split("text", " "))).collect()
    assert [r[0] for r in rows] == [1.0, 1.0, 1.0, 0.1, 1.0, 0.5]


def test_no_range_of_the_mix_holds_much_of_a_source(spark):
    for rate in (0.001, 0.1, 1.0, 1.5, 2.0):
        placed = spark.range(20_000).toDF("doc_id").select(mixing._places(F.lit(rate))[1].alias("range"))
        assert placed.groupBy("range").count().agg(F.max("count")).first()[0] < 100


def test_repeated_documents_follow_the_mix(spark):
    rows = [(i, "ab"[i % 2], "word " * 10) for i in range(100)] + [(None, None, "x y"), (7, "b", None), (8, "a", "")]
    found = mixing.repeated(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert found.columns == ["doc_id", "source", "text"]
    copies = Counter(r.doc_id for r in found.collect())
    assert max(copies.values()) <= 2 and len(copies) > 50


def test_repeated_documents_meet_the_target_of_one_long_document(spark):
    long = " " + "".join(f"w{i}\n" for i in range(1000))
    docs = spark.createDataFrame([(1, "a", long), (2, "b", "x " * 10)], "doc_id long, source string, text string")
    found = sorted((r.text for r in mixing.repeated(docs).collect() if r.source == "a"), key=len)
    assert [len(text.split()) for text in found] == [495, 1000]
    assert found[1] == long and long[1:].startswith(found[0])


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(WORDS)
    rng = random.Random(4)
    texts = TEXTS + ["word " * rng.randint(1, 150) for _ in range(300)]
    pieces = packing.token_pieces(documents(spark, texts), WORDS, 64, 2)
    found = packing.pack(pieces, 64, key=["doc_id", "start"]).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append((r.start, r.token_ids))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert zlib.crc32(b"".join(piece for _, piece in sorted(by_doc[i]))) == zlib.crc32(ids)
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r.length for r in found) > 0.9 * 64 * len(by_sequence)
    assert packing.pack(pieces.limit(0), 64, key=["doc_id", "start"]).count() == 0


def test_short_documents_fill_their_sequences(spark):
    for lengths in ([17], [5], [1], [2000, 17, 90], [270, 1000, 31]):
        counts = {length: 5000 for length in lengths}
        pieces = spark.createDataFrame([(i, n) for n in lengths for i in range(counts[n])], "doc_id long, length long")
        found = packing.pack(pieces, 4096, key=["doc_id"]).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(
            F.col("offset") + F.col("length")).alias("end")).collect()
        assert sum(r.n for r in found) == sum(n * count for n, count in counts.items())
        assert all(r.n == r.end <= 4096 for r in found)
        assert len(found) <= 1 + sum(r.n for r in found) / (0.95 * 4096)


def test_capitals_that_gain_a_mark_in_lower_case_have_the_librarys_ids():
    encoder = text_encoder(WORDS)
    for text in ("YENİ, HABER", "YENİ", "İ.", "Yeni, haber."):
        assert encoder.encode(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_page_text_without_template_and_markup(spark):
    # Made-up pages of one site.
    page = lambda i: (f"<html><title>t</title><script>var a='</p>'</script><body><div>Menu of all pages</div><article><h1>No {i}</h1>"
                      f"<p>Text&nbsp;&amp; more\n of <b>page</b> {i}.<p>Second {i * 7}</article><div class=comments>nice</div></body>")
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(12)] + [(90, None, None), (91, "http://a.example/x", "")]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"No {i}\n\nText & more of page {i}.\n\nSecond {i * 7}" for i in range(12)} | {90: "", 91: ""}
    assert blocks("<p>a<br>b</p>")[0] == ["a b"]


def test_template_of_one_section_of_a_large_host(spark):
    # Made-up pages of one site in four languages.
    page = lambda lang, i: f"<body><p>Same everywhere</p><div>Notice in {lang}</div><p>Text {i} in {lang}</p></body>"
    rows = [(f"http://A.example:80/{lang}/{i}/?q=/x/y", page(lang, i), lang) for lang in ("en", "fr", "de", "es") for i in range(8)]
    rows += [("http://a.example/about", page("la", 1), "la")]
    found = main_texts(spark.createDataFrame(rows, "url string, html string, section string"))
    assert found.columns == ["url", "section", "text"]
    assert {r.url: r.text for r in found.collect()} == {
        url: f"Text {url.split('/')[4]} in {lang}" if lang != "la" else "Notice in la\n\nText 1 in la" for url, _, lang in rows}


@pytest.mark.parametrize("html, text", [
    ('<article class="post category-social tag-sharing"><p>Body</article>', ["Body"]),
    ('<article class="social"><p>Body</article>', ["Body"]),
    ('<main><section id="related-work"><h2 id="comments">On menus</h2><p>Body</section></main>', ["On menus", "Body"]),
    ('<div class="has-sidebar sidebar"><div class="share">Tell all</div><article>Body</article></div>', ["Body"]),
    ('<form id="aspnetForm"><div class="menu">Home</div><p>The body of this page</form>', ["The body of this page"]),
    ('<div class="comment">First of two</div><div class="comment">Other of two</div>', ["First of two", "Other of two"]),
    ('<p>The body of this page</p><form>Search</form><div class="sidebar wide">Links</div>', ["The body of this page"]),
    ('<article><div class="widget">Body</div></article><p>Much other text beside the article</p>', ["Body"]),
    ('<article><p>The body of this page</p><div class="related">Others</div></article>', ["The body of this page"]),
    ('<form><h1>Title</h1><p>Body</p></form><p>Copyright</p>', ["Title", "Body", "Copyright"]),
])
def test_class_names_never_remove_the_article(html, text):
    assert blocks(f"<html><body>{html}</body></html>")[0] == text


@pytest.mark.parametrize("html", [
    '<article><p>Short body</p></article><div class="comments">{}</div>',
    '<article><p>Short body</p><div class="comments"><p>{}</p></div></article>',
    '<article><p>Short body</p><section class="comments"><article><p>{}</p></article></section></article>',
    '<article><p>Short body</p></article><article class="comment">{}</article><article class="comment">{}</article>',
    '<p>Short body</p><div id="comments"><article>{}</article></div>',
    '<p>Short body</p><div class="cookie-notice">{}</div>',
])
def test_comments_and_notices_go_however_long_they_are(html):
    # Made-up comments.
    assert blocks(f"<html><body>{html.replace('{}', 'I think so too. ' * 200)}</body></html>")[0] == ["Short body"]
