import random
import re

from ledgerlake.llm.quality_rules import apply_line_frequency, text_statistics

WORD = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "\n\n", "one", "a b c a b c", "a a a a", "é ü\té ü\u00a0x", "#*$%&|<> \n x\n x\nx"]
    texts += ["".join(rng.choice(["a ", "b ", "cc ", "\n", "# ", "é "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id long, text string, n_words string")
    rows = text_statistics(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force(texts[r.id]), texts[r.id]


def test_furniture_goes_and_depleted_documents_too(spark):
    rows = [(i, "a.example", f"Menu  {i}\nown text number {'x' * (i + 5)} that stays here\n\nend {'y' * i}") for i in range(60)]
    rows += [(100, "a.example", "menu 7\nHi"), (101, "b.example", "menu 7\nHi"), (102, None, None), (103, "a.example", ""), (104, "a.example", "menu 7\nHi")]
    rows += [(200 + i, "c.example", "the same text\nin every copy") for i in range(60)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, source string, text string, line string")
    kept = apply_line_frequency(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[3] == f"own text number {'x' * 8} that stays here\n\nend yyy"
    assert 100 not in texts and 104 not in texts
    assert texts[101] == "menu 7\nHi" and texts[102] is None and texts[103] == ""
    assert all(texts[200 + i] == "the same text\nin every copy" for i in range(60))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert apply_line_frequency(docs).count() == 0
    assert text_statistics(docs).count() == 0
