"""Export archives on disk read back as line tables (the archives and their lines are made up for the test)."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import zipfile

from freight_signals.operators import normalize
from freight_signals.sources import export


def _line(event_id, code, country, tone, width=58):
    fields = [""] * width
    fields[0] = str(event_id)
    for pos, value in ((26, code), (34, tone), (53, country)):
        if pos < width:
            fields[pos] = value
    return "\t".join(fields)


def test_archives_read_as_lines(spark, scratch):
    day1 = [_line(1, "18", "USA", "-2"), _line(2, "18", "USA", "-4"), _line(2, "18", "USA", "-4")]
    day2 = [_line(3, "1", "FRA", "0.5")]
    old = [_line(4, "19", "USA", "1", width=44)]
    os.makedirs(f"{scratch}/2025/11")
    with zipfile.ZipFile(f"{scratch}/2025/11/20251101.aaaa.export.CSV.zip", "w") as archive:
        archive.writestr("20251101.aaaa.export.CSV", "\n".join(day1) + "\n")
    with open(f"{scratch}/2025/11/20251102.bbbb.export.CSV.gz", "wb") as out:
        out.write(gzip.compress(("\r\n".join(day2) + "\r\n").encode()))
    with open(f"{scratch}/20251102.cccc.export.CSV", "w") as out:
        out.write("\n".join(old))
    with open(f"{scratch}/notes.txt", "w") as out:
        out.write("not an export file")

    lines = export.read_export_archives(spark, scratch)
    got = sorted(tuple(r) for r in lines.collect())
    d1, d2 = dt.date(2025, 11, 1), dt.date(2025, 11, 2)
    assert got == sorted(
        [("20251101.aaaa.export.CSV.zip", d1, i + 1, line) for i, line in enumerate(day1)]
        + [("20251102.bbbb.export.CSV.gz", d2, 1, day2[0]), ("20251102.cccc.export.CSV", d2, 1, old[0])])

    events = normalize.aggregate_events(export.read_event_export(lines))
    assert sorted(tuple(r) for r in events.collect()) == [(d1, "USA", "18", 3, -10 / 3), (d2, "FRA", "01", 1, 0.5)]
    assert [tuple(r) for r in export.rejected_files(lines).collect()] == [("20251102.cccc.export.CSV", d2, 44)]


def test_line_numbers_continue_across_batches(spark, scratch):
    lines = [_line(i, "18", "USA", str(i)) for i in range(1, 8)]
    with zipfile.ZipFile(f"{scratch}/20251103.dddd.export.CSV.zip", "w") as archive:
        archive.writestr("20251103.dddd.export.CSV", "\n".join(lines))
    got = export.read_export_archives(spark, scratch, lines_per_batch=3).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in got] == list(enumerate(lines, start=1))
