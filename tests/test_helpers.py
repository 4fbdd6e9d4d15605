"""Column helpers and file readers on small hand-made rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from gravewise.functions import ids
from gravewise.plans import exports
from gravewise.sources import files


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_merge_properties_metadata_wins(spark):
    df = spark.createDataFrame([({"plot_id": "1", "a": "x"}, {"plot_id": "9", "b": "y"})],
                               "base map<string,string>, meta map<string,string>")
    got = df.select(exports.merge_properties(F.col("base"), F.col("meta")).alias("m")).first().m
    assert got == {"plot_id": "9", "a": "x", "b": "y"}
    got = spark.createDataFrame([('{"denomination": "RC"}',)], "j string") \
        .select(exports.metadata_get(F.col("j"), "$.denomination").alias("d")).first().d
    assert got == "RC"


def test_file_readers(spark, tmp_path):
    reg = tmp_path / "register.csv"
    # made-up register lines: a good one, a short one, a long one, a quoted name
    reg.write_text('R1,Ann  Lee,2001-02-03, Cemetery 1\nR2,Bob\nR3,a,b,c,d\nR4,"Lee, Ann",31.12.1999,C\n')
    good, bad = files.read_register_csv(spark, str(reg))
    g = {r.record_id: r for r in good.collect()}
    assert set(g) == {"R1", "R4"}
    assert g["R1"].full_name == "Ann Lee" and g["R1"].death_date == dt.date(2001, 2, 3)
    assert g["R4"].full_name == "Lee, Ann" and g["R4"].death_date == dt.date(1999, 12, 31)
    assert bad.count() == 2
    tree = tmp_path / "tree.csv"
    tree.write_text("person_id,full_name,birth_year,death_year,district,tree_source\n"
                    "T1,,1900,,d,s\nT2,Eve Ray,x,1950,d,s\n")
    t = {r.person_id: r for r in files.read_tree_csv(spark, str(tree)).collect()}
    assert t["T1"].full_name == "UNKNOWN" and t["T1"].death_year == 0
    assert files.known_names(files.read_tree_csv(spark, str(tree)), "full_name").count() == 1
    cad = tmp_path / "cad.csv"
    cad.write_bytes("﻿PLOT_ID,SECTOR,X_COORD,Y_COORD\nA-23,S1,1.5x,n/a\n".encode())
    rows = files.read_cad_csv(spark, str(cad)).collect()
    assert rows[0].PLOT_ID == "A-23" and rows[0].X_COORD == "1.5x"
    assert files.read_cad_csv(spark, str(tmp_path / "missing.csv")).count() == 0
