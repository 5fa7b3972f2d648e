from collections import Counter

import pytest
from pyspark.sql import functions as F

from quern.plans import corpus
from quern.streaming import words
from quern.streaming.sources import landed_text_stream, stamped_line


# Made-up files: each inner list is what lands at one time.
LANDED = [["tea pen", "tea  cup\rink"], ["pen"], ["", "ink tea", "ink"], ["cup"]]


def test_every_arrival_emits_all_totals(spark, tmp_path):
    """Files land one arrival at a time, with a restart between; each output is compared."""
    landing, total = tmp_path / "landing", Counter()
    for i, lines in enumerate(LANDED):
        folder = landing / f"batch={1_772_600_000_000_000 + i}"
        folder.mkdir(parents=True)
        (folder / "part-0.txt").write_bytes("\n".join([*lines, ""]).encode())
        for name, start in (("running", words.start_running_word_count), ("each", words.start_batch_word_count)):
            start(landed_text_stream(spark, str(landing)), str(tmp_path / name), str(tmp_path / f"{name}-state")).awaitTermination()
        here = Counter(w for line in lines for w in line.split(" "))
        total += here
        written = lambda name: {r["word"]: r["count"] for r in spark.read.parquet(str(tmp_path / name / f"batch_id={i}")).collect()}
        assert written("running") == dict(total) and written("each") == dict(here)
    assert {r["word"]: r["count"] for r in corpus.word_count_files(spark, str(landing / "*")).collect()} == dict(total)


def test_arrivals_sharing_a_file_are_counted_apart(spark, tmp_path):
    """Made-up lines: some hold tabs or begin like a stamp, one arrival lies before 1970, one line has no stamp."""
    arrivals = {-5: ["7\ttea", "tea"], 12: ["", " tea", "cup\tink tea"], 13: ["tea\rpen", "  "]}
    rows = [(us, line) for us, lines in arrivals.items() for line in lines]
    landing = str(tmp_path / "landing")
    lines = spark.createDataFrame(rows, "us bigint, line string").coalesce(1)
    lines.select(stamped_line(F.timestamp_micros("us"), F.col("line"))).write.text(landing)
    (tmp_path / "landing" / "part-x.txt").write_text("no stamp\n")
    words.start_batch_word_count(landed_text_stream(spark, landing, stamped=True), str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    counted = words.read_batch_word_counts(spark, str(tmp_path / "out")).select(F.unix_micros("batch_ts"), "word", "count")
    expected = Counter((us, w) for us, line in rows if line.strip(" ") or not line for w in line.split(" "))
    expected += Counter({(None, "no"): 1, (None, "stamp"): 1})
    assert sorted(map(tuple, counted.collect()), key=str) == sorted(((*k, n) for k, n in expected.items()), key=str)
