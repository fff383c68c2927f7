"""CSV export files: header variants, quoting, strict header order and round trips."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chatlens.operators.reports import SUITE, monthly_chat_summary, monthly_menu_usage
from chatlens.operators.reports_sql import MONTHLY_CHAT_SUMMARY_SQL
from chatlens.plans import jobs
from chatlens.sources import csv_files
from chatlens.sources.typed import typed_chats
from tests.compare import assert_same
from tests.golden import EXPECTED, MONTH, raw_frame, sort_key

HEADER = ("RoomCode,RoomStatus,ChatEndTime,UserId,ClosedBy,UserOs,ChatChannel,CsatTriggeredAt,CsatSubmittedAt,"
          "CsatScore,{menu}RecipeFlow,FirstAgentFirstResponseTime,TotalAgentResponseTime,AverageAgentResponseTime,"
          "RecipeId,RecipeName,ClosingComment")


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _golden_csv(spark, folder):
    csv_files.write_export_files(raw_frame(spark), folder)
    return folder


def _report(rows_df, report, month=MONTH):
    df = report.compute(typed_chats(rows_df.withColumn("client_id", F.lit("c"))), month)
    return sorted((tuple(r)[1:] for r in df.collect()), key=sort_key)


def test_golden_round_trip_gives_golden_reports(spark, scratch_dir):
    back = csv_files.read_export_files(spark, _golden_csv(spark, f"{scratch_dir}/exports"))
    for rep in SUITE:
        assert _report(back, rep) == sorted(EXPECTED[rep.name], key=sort_key), rep.name


@pytest.mark.parametrize("menu", ["MAINMENU", "main-menu", "mainmenu"])
def test_menu_header_spellings(spark, scratch_dir, menu):
    # Made-up records for the test.
    body = "\n".join([HEADER.format(menu=f"{menu},"),
                      "r1,RESOLVED,03-03-2025 09:15:00,u1,System,Linux,LIVECHAT,,,,Billing,start,,,,1,S,x",
                      "r2,RESOLVED,03-03-2025 09:15:00,u1,System,Linux,LIVECHAT,,,,Billing,start,,,,1,S,x"]) + "\n"
    _write(f"{scratch_dir}/m", "a.csv", body)
    back = csv_files.read_export_files(spark, f"{scratch_dir}/m")
    rows = monthly_menu_usage(typed_chats(back.withColumn("client_id", F.lit("c")))).collect()
    assert [(r.month, r.main_menu, r.main_menu_chat_counts) for r in rows] == [(3, "Billing", 2)]


def test_first_menu_alias_wins_and_extra_columns_are_dropped(spark, scratch_dir):
    header = HEADER.format(menu="main_menu,MAINMENU,") + ",Tags"
    body = header + "\nr1,RESOLVED,03-03-2025 09:15:00,u1,System,Linux,LIVECHAT,,,,first,second,start,,,,1,S,x,t1\n"
    _write(f"{scratch_dir}/two", "a.csv", body)
    back = csv_files.read_export_files(spark, f"{scratch_dir}/two")
    row = back.first()
    assert row.main_menu == "first" and row.recipe_flow == "start" and "Tags" not in back.columns


def test_missing_menu_column_is_optional_and_missing_required_fails(spark, scratch_dir):
    _write(f"{scratch_dir}/nomenu", "a.csv", HEADER.format(menu="") + "\nr1,RESOLVED,,,,,,,,,,,,,,,\n")
    back = csv_files.read_export_files(spark, f"{scratch_dir}/nomenu")
    assert "main_menu" not in back.columns
    typed_chats(back.withColumn("client_id", F.lit("c")))
    _write(f"{scratch_dir}/short", "a.csv", "RoomCode,RoomStatus\nr1,RESOLVED\n")
    short = csv_files.read_export_files(spark, f"{scratch_dir}/short").withColumn("client_id", F.lit("c"))
    with pytest.raises(ValueError, match="ChatEndTime|chat_end_time"):
        typed_chats(short)


def test_doubled_quotes_and_ids_stay_text(spark, scratch_dir):
    rows = [HEADER.format(menu=""),
            'r1,RESOLVED,03-03-2025 09:15:00,007,System,Linux,LIVECHAT,,,n/a,start,,,,1,S,"say ""hi"", ok"',
            'r2,RESOLVED,03-03-2025 09:16:00,7,System,Linux,LIVECHAT,,,,start,,,,1,S,plain']
    _write(f"{scratch_dir}/q", "a.csv", "\n".join(rows) + "\n")
    back = csv_files.read_export_files(spark, f"{scratch_dir}/q")
    got = {r.room_code: (r.user_id, r.closing_comment) for r in back.collect()}
    assert got == {"r1": ("007", 'say "hi", ok'), "r2": ("7", "plain")}
    summary = monthly_chat_summary(typed_chats(back.withColumn("client_id", F.lit("c")))).first()
    assert summary.unique_users == 2


def test_files_with_different_headers_are_read_together(spark, scratch_dir):
    _golden_csv(spark, f"{scratch_dir}/mixed/one")
    row = "\nr9,03-03-2025 09:15:00,RESOLVED,,,,,,,,,,,,,,,\n"
    swapped = HEADER.format(menu="main-menu,").replace("RoomStatus,ChatEndTime", "ChatEndTime,RoomStatus")
    _write(f"{scratch_dir}/mixed/two", "b.csv", "\ufeff" + swapped + row)
    _write(f"{scratch_dir}/mixed/two", "c d+e%20.csv", "Tags," + swapped + row.replace("r9", "x,r8"))
    one = csv_files.read_export_files(spark, f"{scratch_dir}/mixed/one").count()
    back = csv_files.read_export_files(spark, [f"{scratch_dir}/mixed/one", f"{scratch_dir}/mixed/two"])
    assert back.count() == one + 2
    found = {r.room_code: (r.room_status, r.chat_end_time, r.file_name.rsplit("/", 1)[1]) for r in back.collect()}
    assert found["r9"] == ("RESOLVED", "03-03-2025 09:15:00", "b.csv")
    assert found["r8"] == ("RESOLVED", "03-03-2025 09:15:00", "c d+e%20.csv")


def test_round_trip_keeps_every_field_of_odd_rows(spark, data_root, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "chat_exports.parquet"))
    cols = [c for _, c in csv_files.RAW_COLUMNS]
    csv_files.write_export_files(raw, f"{scratch_dir}/odd", files=4)
    back = csv_files.read_export_files(spark, f"{scratch_dir}/odd").select(*cols)
    assert back.exceptAll(raw.select(*cols)).count() == 0
    assert raw.select(*cols).exceptAll(back).count() == 0


def test_menu_headers_that_differ_only_in_case_keep_the_first(spark, scratch_dir):
    # Made-up record for the test.
    body = HEADER.format(menu="Main_Menu,main_menu,") + "\nr1,RESOLVED,03-03-2025 09:15:00,u1,System,Linux,LIVECHAT,,,,first,second,start,,,,1,S,x\n"
    _write(f"{scratch_dir}/case", "a.csv", body)
    row = csv_files.read_export_files(spark, f"{scratch_dir}/case").first()
    assert row.main_menu == "first" and row.recipe_flow == "start"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_round_trip_by_client_folder_changes_no_report(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(jobs.csv_round_trip(spark, path), path, MONTHLY_CHAT_SUMMARY_SQL)
