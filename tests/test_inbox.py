"""An inbox of CSV files with differing headers: reports per client, in one run or as files land."""

import os
import re

import pytest

from chatlens.__main__ import main
from chatlens.plans.inbox import publish_inbox

# All files and records are made up for the test.
NAMES = ("RoomCode,RoomStatus,ChatEndTime,UserId,ClosedBy,UserOs,ChatChannel,CsatTriggeredAt,CsatSubmittedAt,CsatScore,"
         "{}RecipeFlow,FirstAgentFirstResponseTime,TotalAgentResponseTime,AverageAgentResponseTime,RecipeId,RecipeName,ClosingComment")
CHAT = 'r{n},RESOLVED,03-03-2025 09:15:00,u{n},System,Linux,LIVECHAT,,,,{menu}start->pay,,,,1,Help,"two\nlines, ""quoted"""'
FILES = {
    "acme/web/2025-03-04/a.csv": NAMES.format("MAINMENU,") + "\n" + CHAT.format(n=1, menu="Billing,") + "\n" + CHAT.format(n=2, menu=",") + "\n",
    "acme/web/2025-03-05/b.csv": NAMES.format("") + ",Tags\r\n" + CHAT.format(n=3, menu="") + ",x\r\n",
    "acme/web/2025-03-06/two-menus.csv": NAMES.format("Main_Menu,main_menu,") + "\n" + CHAT.format(n=4, menu="Orders,Billing,"),
    "beta/2025-03-04/no-menu.csv": NAMES.format("") + "\n" + CHAT.format(n=5, menu="") + "\n",
    "beta/2025-03-04/empty.csv": "",  # Spark's readers pass over files without content
    "gone/2025-03-04/marked.csv": "\ufeff" + NAMES.format("") + "\n" + CHAT.format(n=6, menu="") + "\n",
    "gone/2025-03-05/short.csv": "RoomCode,RoomStatus\nr7,RESOLVED\n",
    "stray.csv": NAMES.format("") + "\n" + CHAT.format(n=8, menu="") + "\n",
}
TOTALS = {
    "acme/web": {"chat_metrics": (1, 4), "channel_metrics": (1, 4), "hourly_metrics": (1, 4), "weekday_metrics": (1, 4), "csat_metrics": (0, 0),
                 "menu_metrics": (2, 2), "drops_metrics": (1, 4), "agent_metrics": (0, None), "recipe_metrics": (1, 4), "bot_closure_metrics": (1, 4)},
    "beta": {"chat_metrics": (1, 1), "channel_metrics": (1, 1), "hourly_metrics": (1, 1), "weekday_metrics": (1, 1), "csat_metrics": (0, 0),
             "menu_metrics": (None, None), "drops_metrics": (1, 1), "agent_metrics": (0, None), "recipe_metrics": (1, 1), "bot_closure_metrics": (1, 1)},
}


def _land(folder, names):
    for name in names:
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(FILES[name])


def _totals(result):
    found = {}
    for r in result.collect():
        found.setdefault(r.client_id, {})[r.report] = (r.row_count, r.chats)
    return found


def test_an_inbox_without_usable_files_gives_no_reports(spark, scratch_dir):
    _land(scratch_dir, ["stray.csv", "gone/2025-03-05/short.csv"])
    assert publish_inbox(spark, scratch_dir, f"{scratch_dir}-reports", 3).count() == 0
    with pytest.raises(ValueError):
        publish_inbox(spark, scratch_dir, f"{scratch_dir}-reports", 13)


def test_listing_rejected_files_reads_the_inbox_in_several_tasks(spark, scratch_dir):
    names = [f"gone/2025-03-05/short-{n}.csv" for n in range(12)]
    for name in names:
        os.makedirs(os.path.dirname(os.path.join(scratch_dir, name)), exist_ok=True)
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as out:
            out.write("RoomCode,RoomStatus\nr7,RESOLVED\n")
    publish_inbox(spark, scratch_dir, f"{scratch_dir}-reports", 3)
    listed = spark.read.parquet(f"{scratch_dir}-reports/_rejected_files")
    assert listed.count() == 12 and len(listed.inputFiles()) > 1
