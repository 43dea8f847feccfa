"""CSV reading and writing against Python's csv module."""

import csv
import io

import duckdb
import pytest

from tejado import schemas
from tejado.plans import crawls, exports

from conftest import table_dir

HEADERS = [h for _, h in schemas.CLEAN_CSV_COLUMNS]
COLUMNS = [c for c, _ in schemas.CLEAN_CSV_COLUMNS]


def parse_written(lines_df):
    files = {}
    for cid, _, line in sorted(tuple(r) for r in lines_df.collect()):
        files.setdefault(cid, []).append(line)
    return {cid: list(csv.reader(io.StringIO("\n".join(ls), newline=""))) for cid, ls in files.items()}


def test_clean_csv_files_hold_the_job_rows_in_order(spark):
    d = table_dir("sf0.01")
    out = crawls.run_final_job(spark, d)
    written = parse_written(out.csv_lines)
    listings = out.listings.orderBy("crawl_id", "page_seq", "row_no", "col_no").collect()
    by_crawl = {}
    for r in listings:
        by_crawl.setdefault(r["crawl_id"], []).append(["" if r[c] is None else str(r[c]) for c in COLUMNS])
    assert set(written) == set(by_crawl)
    for cid, rows in written.items():
        assert rows[0] == HEADERS
        assert rows[1:] == by_crawl[cid]
    on_disk = spark.read.text(out.csv_dir).count()
    assert on_disk == out.csv_lines.count()


def test_listing_files_on_disk(spark):
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="tejado-files-")
    # made-up saved files, one per layout
    with open(os.path.join(folder, "clean.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(",".join(HEADERS) + "\n" + 'T,"3 Cuartos | 2 Baños","$1,000",Casa ,"a , b",/l,Acme,3,2,a,b\n')
    with open(os.path.join(folder, "indexed.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(",Type,Broker,Title,Rooms,Price,Location,Link,Bedrooms,Bathrooms,Neighborhood,City\n"
                "0,Solar,N/A,T2,,$5,\"x , y\",/m,,,x , y\n")
    rows = {r["layout"]: r for r in exports.read_listing_files(spark, folder).collect()}
    assert rows["clean"]["price"] == "$1,000" and rows["clean"]["bedrooms"] == 3 and rows["clean"]["city"] == "b"
    assert rows["indexed"]["broker"] is None and rows["indexed"]["city"] == " y" and rows["indexed"]["bedrooms"] is None
