import hashlib
import re

import pytest

from batchflow.llm import fill_in_middle as fim

TEXTS = [None, "", "\n", "one line", "two\nlines", "a\nb\nc\nd\n", "ends\n\n\n", "has <S> in it\nand more", "é\r\nü\x00x\n" * 50,
         "long line " * 9000, "line\n" * 20_000]


def expected(doc_id, text, seed=7, percent=100, suffix_first=50):
    """(n, form, prefix, middle, suffix, output), from the text as one string."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(lines)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * len(TEXTS) + i, text, "x", 1) for k in range(4) for i, text in enumerate(TEXTS)]
    # Repeated rows, and one id with two texts.
    return spark.createDataFrame(rows + rows[5:8] + [(3, "other\ntext", "x", 1)], "doc_id long, text string, form string, n int")


def test_outputs_as_from_whole_texts(docs):
    for order in (fim.Order(), fim.Order(seed=1, percent=60, suffix_first=20)):
        found = sorted((tuple(r) for r in fim.outputs(docs, order).collect()), key=repr)
        assert found == sorted(((r.doc_id, *expected(r.doc_id, r.text, order.seed, order.percent, order.suffix_first))
                                for r in docs.collect()), key=repr)


def test_texts_are_rebuilt_from_outputs(docs):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    wanted = []
    for r in docs.collect():
        *parts, output = expected(r.doc_id, r.text)
        wanted.append((r.doc_id, *parts, sha(output), sha(r.text or "")))
    assert sorted((tuple(r) for r in fim.digests(docs).collect()), key=repr) == sorted(wanted, key=repr)


def test_documents_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, None)], "doc_id long, text string")
    assert {r.restored_sha256 for r in fim.digests(docs).collect()} == {hashlib.sha256(t).hexdigest() for t in (b"a\nb", b"")}
    assert fim.digests(docs.limit(0)).collect() == fim.outputs(docs.limit(0)).collect() == []
