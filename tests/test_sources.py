"""Round trips for the raw file readers, on invented rows."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from cinewire.plans import load_jobs, ratings_jobs


def _write(folder: str, name: str, text: str, encoding: str = "utf-8") -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding) as f:
        f.write(text)
    return path


def test_loaded_data_files_serve_the_ratings_jobs(spark):
    landed, target = (tempfile.mkdtemp(prefix="cinewire-load-") for _ in range(2))
    _write(landed, "ratings", "1\t10\t4\t88\n1\t10\n2\t10\t5\t89\n")
    _write(landed, "users", "1|24|M|writer|08540\n2|30|F|writer|1\n")
    _write(landed, "movies", '1|"A ""b"" | c\nd"|||' + "|0" * 19 + "\nx|B|||" + "|0" * 19 + "\n")
    _write(landed, "genres", "unknown|0\n\n")
    _write(landed, "occupations", "writer\n")
    got = {r.file_name: (r.rows_loaded, r.rows_rejected) for r in load_jobs.load_data_files(spark, landed, target).collect()}
    assert got == {"ratings": (2, 1), "users": (2, 0), "movies": (1, 1), "genres": (1, 0), "occupations": (1, 0)}
    assert ratings_jobs.mean_age_by_occupation(spark, target).first().mean_age == 27.0
    assert ratings_jobs.dataset_profile(spark, target).first().total_ratings == 2
    broken = {r.file_name: r.line for r in spark.read.parquet(target + "/broken_records.parquet").collect()}
    assert broken["ratings"] == "1\t10" and broken["movies"].startswith("x|B|")
