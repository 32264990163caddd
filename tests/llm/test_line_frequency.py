"""Quality rules and line counts against a plain version on small invented documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shoplens.llm.line_frequency import judge_documents, without_lines

SCHEMA = "doc_id long, text string, site string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_judgement(rows: list[tuple], max_docs: int, max_share: float, percent: int) -> list[tuple]:
    holders, texts = defaultdict(set), defaultdict(set)
    norm = lambda line: " ".join(w.encode().lower().decode() for w in WORD.findall(line))
    for _, text, site, _ in rows:
        texts[site].add(text or "")
        for line in (text or "").split("\n"):
            if norm(line):
                holders[site, norm(line)].add(text)
    result = []
    for doc_id, text, site, _ in rows:
        text = text or ""
        words, lines = WORD.findall(text), text.split("\n")
        worded = [line for line in lines if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        removed = [n for n, line in enumerate(lines) if norm(line) and len(holders[site, norm(line)]) > max(max_docs, max_share * len(texts[site]))]
        gone = sum(len(WORD.findall(lines[n])) for n in removed)
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        result.append((doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(worded) - len(set(worded)),
                       len(inside), failed, removed, gone, not failed and 100 * gone <= percent * len(words)))
    return result


def test_judgement_equals_plain_version(spark):
    rng = random.Random(3)
    common = [f"Menu {i} | home & contact" for i in range(4)] + ["ALL rights\treserved", "all  RIGHTS reserved "]
    rows: list[tuple] = [(1, None, "a", "x"), (2, "", None, "x"), (3, "\n \n", "a", "x"), (None, "é¹ \x1f word x\r\n" * 40, None, "x")]
    for i in range(200):
        lines = [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 30))) for _ in range(rng.randrange(1, 8))]
        lines += rng.choices([*common, "", " "], k=rng.randrange(12))
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), rng.choice(("a", "b", None)), "x"))
    rows += rows[20:40] + [(900 + i, rows[50][1], "a", "x") for i in range(60)]  # repeated rows and copies
    docs = spark.createDataFrame(rows, SCHEMA)
    found = judge_documents(docs, "site", max_docs=5, max_share=0.1, max_removed_percent=30).collect()
    key = lambda row: tuple(str(v) for v in row)
    expected = plain_judgement(rows, 5, 0.1, 30)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert {row[-1] for row in expected} == {True, False} and any(row[7] for row in expected)


def test_removed_lines_and_an_empty_table(spark):
    text = spark.createDataFrame([("a\nb\n\nc", [1, 3])], "text string, numbers array<int>")
    assert text.select(without_lines(F.col("text"), F.col("numbers"))).first()[0] == "a\n"
    assert judge_documents(spark.createDataFrame([], SCHEMA), "site").count() == 0
