"""Similar names and repaired texts against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sightline import jobs
from sightline.functions.encoding import repair_encoding, repaired
from sightline.operators.names import similar_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs_compared(spark):
    pick = random.Random(4)  # made-up names
    people = {"".join(pick.choices("abé", k=pick.randint(1, 5))) + " " * pick.randint(0, 1) + "".join(pick.choices("abo", k=pick.randint(0, 6)))
              for _ in range(150)} | {"an peeters", "peeters an", "é", "peters jan de"}
    people = sorted({" ".join(name.split()) for name in people})
    left, right = people[::2], people[1::2] + people[:5]
    table = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    ordered = lambda name: " ".join(sorted(name.split(" ")))
    for most in (0, 1, 2):
        found = {tuple(r) for r in similar_names(table(left), table(right), most).collect()}
        assert found == {(a, b, n) for a in left for b in right if (n := edits(ordered(a), ordered(b))) <= most}


def test_misread_text_is_repaired_and_sound_text_stays():
    misread = lambda text: "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in text.encode())
    for text in ("é", "Ça va, où? naïve", "œuvre – “quoted” …", "日本語", "𝒳 marks", "à b", "Ýr"):
        assert repaired(text) == text
        assert repaired(misread(text)) == repaired(misread(misread(text))) == text
    assert repaired("caf<U+00E9> <U+00C3><U+00A9> <U+D800> <U+12>") == "café é <U+D800> <U+12>"
    assert repaired("l\x91orme \x96 Ã© Ã Â Ã©Â") == "l'orme - é Ã Â éÂ"
    assert repaired("Â\x91tis â‚ â‚¬") == "'tis â‚ €"


def test_repairs_in_spark(spark, data_dir):
    given = ["Ã©t<U+00E9>", None, "été", "", "x\x96y"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(given)], "i int, text string")
    assert [r[0] for r in rows.orderBy("i").select(repair_encoding(F.col("text"))).collect()] == ["été", None, "été", "", "x-y"]
    folder = str(data_dir / "odd")
    found = {(r.source, r.text): (r.repaired, r.n_rows) for r in jobs.text_repairs(spark, folder).collect()}
    wanted = {}
    for source, columns in (("sightings", ["scheme", "common_name", "scientific_name", "observer", "notes"]), ("sites", ["name"])):
        for row in spark.read.parquet(f"{folder}/{source}.parquet").select(*columns).collect():
            for column, text in zip(columns, row):
                if text is not None and repaired(text) != text:
                    key = (f"{source}.{column}", text)
                    wanted[key] = (repaired(text), wanted.get(key, (None, 0))[1] + 1)
    assert found == wanted and found


def test_shortened_names_are_never_broadcast(spark):
    table = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    met = similar_names(table(["an peeters", "jo maes"]), table(["peters an", "li claes"]))
    assert [tuple(r) for r in met.collect()] == [("an peeters", "peters an", 1)]
    assert "Broadcast" not in met._jdf.queryExecution().toString()
