"""The report of all filter orders against one that applies the filters to every document. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from chronolake.llm.filter_audit import judged, order_report, survivors

SCHEMA = "doc_id long, text string, lang string, part string, digest int, A int, good int, toxic int"


def made_up_rows():
    pick = random.Random(3)
    texts = [None, "", " x\t", " ", "PLAIN text"]
    for _ in range(60):
        words = pick.choices(["ab", "Ab", "cé", "AB", "d"] + [f"w{i}" for i in range(pick.choice([3, 400]))], k=pick.choice([20, 199, 200, 320]))
        texts.append(pick.choice([" ", "\n", " \t "]).join(words) + pick.choice(["", "", " #", "|", "\f"]))
    texts += pick.choices(texts, k=40)
    rows = [(i, text, pick.choice(["en", "de", None, ""]), "p", 1, 2, pick.choice([0, 1, None]), pick.choice([0, 1])) for i, text in enumerate(texts)]
    return [*rows, rows[-1], rows[7], (None, texts[5], "en", "p", 1, 2, 1, 1), (None, texts[5], "en", "p", 1, 2, 1, 1)]


def fails(rows):
    """Which filters each row fails, by plain loops."""
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)
        out.append({
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": copy,
        })
    return out


def test_every_order_is_reported_as_if_it_had_been_run(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    labelled = documents.select(F.struct("doc_id", "text").alias("row"), "good", "toxic").select("row.doc_id", "good", "toxic").where("doc_id is not null").distinct()
    found = judged(documents).join(labelled.withColumnRenamed("doc_id", "id"), "id", "left")
    report = order_report(found, "ABCDE", losses=["good", "toxic"]).collect()

    parts, want, shapley = sorted({r[2] or "" for r in rows}), {}, Counter()
    judged_rows = [(r[2] or "", f, r[6] == 1 and r[0] is not None, r[7] == 1 and r[0] is not None) for r, f in zip(rows, fails(rows))]
    for part in parts:
        for order in permutations("ABCDE"):
            left = [r for r in judged_rows if r[0] == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if r[1][name]], [r for r in left if not r[1][name]]
                shapley[part, name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(r[1][name] for r in everyone) - len(gone),
                    sum(r[1][name] and sum(r[1].values()) == 1 for r in everyone), sum(r[2] for r in gone), sum(r[3] for r in gone), name,
                ]
    got = {(r["part"], r["filter_order"], r["step"]): [*r[3:]] for r in report}
    assert len(report) == len(got) == len(parts) * 600
    assert got == {k: [*v[:-1], shapley[k[0], v[-1]]] for k, v in want.items()}


def test_no_documents_give_no_report(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert order_report(judged(nothing), "ABCDE").collect() == []


def test_survivors_of_every_set_of_filters():
    import numpy as np

    cells = np.random.default_rng(1).integers(0, 9, (16, 2))
    want = [[sum(cells[m, c] for m in range(16) if not m & s) for c in range(2)] for s in range(16)]
    assert survivors(cells).tolist() == want
