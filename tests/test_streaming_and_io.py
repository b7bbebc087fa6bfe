"""Streaming upserts with restarts, the incremental map, and export round trips."""

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from hostlens.plans.protocols import insecure_service_rates
from hostlens.plans.snapshot import build_snapshot, load_host_snapshot, snapshot_summary
from hostlens.plans.vulnerabilities import cve_prevalence_from, host_cve_map_from, matches_of_hosts
from hostlens.sources.catalog import Tables
from hostlens.sources.exports import read_csv_export, read_json_export
from hostlens.sources.hosts import snapshot
from sqlcheck import data_dir, rows_of_spark


def test_hosts_of_one_file_are_multiplied_by_many_tasks(spark):
    hosts = spark.range(1000).coalesce(1).selectExpr("cast(id as string) host_ip", "'cpe:2.3:o:a:b:1:x:x:x:x:x:x:x' uri")
    matches = spark.createDataFrame([("cpe:2.3:o:a:b:1:x:x:x:x:x:x:x", "CVE-1", "p")], "uri string, cve_id string, cpe string")
    found = matches_of_hosts(hosts, matches)
    assert found.count() == 1000 and found.select(F.spark_partition_id()).distinct().count() > 1


def test_tied_records_give_one_host_everywhere(spark):
    # Made-up records of one address with the same time: each job must keep the same one, whatever it reads.
    t = Tables(spark, data_dir("sf0.001"))
    uri = host_cve_map_from(snapshot(t.hosts, "operating_system"), t.advisories).first().host_ip
    host = t.hosts.where(F.col("host_identifier.ipv4") == uri).limit(1)
    other = host.withColumn("operating_system", F.lit(None).cast(host.schema["operating_system"].dataType)).withColumn(
        "location", F.col("location").withField("country", F.lit("Elsewhere")))
    bare = host.withColumn("location", F.col("location").withField("continent", F.lit(None).cast("string")))
    tied = host.unionByName(other).unionByName(bare).unionByName(host.withColumn("services", F.lit(None).cast(host.schema["services"].dataType)))
    whole = build_snapshot(tied)[0].first()
    for columns in (["location"], ["operating_system"], ["ports_list"], ["services"], ["location", "services"]):
        assert snapshot(tied, *columns).select(*columns).first() == tuple(whole[c] for c in columns)
    matched = host_cve_map_from(snapshot(tied, "operating_system"), t.advisories).count() > 0
    prevalence = cve_prevalence_from(snapshot(tied, "location", "autonomous_system", "operating_system"), t.advisories)
    assert all((r.hosts_with_cve > 0) == matched for r in prevalence.collect())


def test_stored_tables_keep_apart(spark):
    first = load_host_snapshot(spark, data_dir("odd"))
    before = rows_of_spark(first)
    load_host_snapshot(spark, data_dir("sf0.001"))
    assert rows_of_spark(first) == before


def test_readers_bind_by_name_and_cast(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    # Made-up warehouse download: numbers quoted, a missing field, Namibia's code NA.
    rows = [{"country": "Namibia", "country_code": "NA", "host_count": "120", "rate": "1.5"},
            {"country": "Peru", "host_count": "7", "rate": "n/a"}]
    with open(os.path.join(folder, "export.json"), "w") as f:
        json.dump(rows, f)
    got = read_json_export(spark, os.path.join(folder, "export.json"), {"host_count": "bigint", "rate": "double"})
    assert sorted(rows_of_spark(got.select("country", "country_code", "host_count", "rate"))) == \
        [("Namibia", "NA", 120, 1.5), ("Peru", None, 7, None)]
    # Made-up spreadsheet download: columns in another order, a quoted comma, an empty cell.
    with open(os.path.join(folder, "export.csv"), "w") as f:
        f.write('total,name,code\n5,"Korea, Republic of",KR\n,Namibia,NA\n')
    csv = read_csv_export(spark, os.path.join(folder, "export.csv"), {"total": "bigint"})
    assert sorted(rows_of_spark(csv.select("code", "name", "total")), key=str) == \
        sorted([("KR", "Korea, Republic of", 5), ("NA", "Namibia", None)], key=str)
