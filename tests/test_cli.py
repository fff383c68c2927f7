"""The command line publishes the suite from a folder of CSV exports."""

import os

from chatlens.__main__ import main
from chatlens.config import REPORT_FOLDERS

HEADER = ("RoomCode,RoomStatus,ChatEndTime,UserId,ClosedBy,UserOs,ChatChannel,CsatTriggeredAt,CsatSubmittedAt,"
          "CsatScore,Main_Menu,RecipeFlow,FirstAgentFirstResponseTime,TotalAgentResponseTime,"
          "AverageAgentResponseTime,RecipeId,RecipeName,ClosingComment")


def test_cli_writes_all_ten_folders(spark, scratch_dir):
    exports = os.path.join(scratch_dir, "inbox")
    os.makedirs(exports)
    # Made-up export rows for the test.
    with open(os.path.join(exports, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n")
        fh.write("r1,RESOLVED,03-03-2025 09:15:00,u1,System,Android 14,LIVECHAT,,,,Billing,start->menu,,,,1,Support,Timeout\n")
        fh.write("r2,RESOLVED,04-03-2025 10:15:00,u1,agent_a,iOS 17,WHATSAPP,,,,Billing,start,00:00:30,00:01:00,00:00:30,1,Support,Solved\n")
    root = os.path.join(scratch_dir, "reports")
    main(["--exports", exports, "--client", "acme/web", "--export-root", root, "--month", "3"])
    for folder in REPORT_FOLDERS:
        path = os.path.join(root, "acme/web", "3", "output", folder)
        assert os.path.isdir(path), folder
    hourly = spark.read.parquet(os.path.join(root, "acme/web", "3", "output", "hourly_metrics"))
    assert sorted(tuple(r) for r in hourly.collect()) == [(9, 1), (10, 1)]
