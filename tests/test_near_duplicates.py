"""Near-duplicate comment clusters on made-up comments."""

from pyspark.sql import functions as F

from chatlens.operators.comments import closing_comment_near_duplicates


def test_variants_cluster_and_different_comments_stay_apart(spark):
    # Made-up closing comments for the test.
    texts = [
        "Customer issue resolved", "customer issue resolved.", "Customer  issue\nresolved",
        "Cliente: issue résolved", "Timeout", "TIMEOUT ", "Solved", "Idle, closed",
        "Refund issued to card", "refund issued to the card",
    ]
    rows = [("c1", f"r{i}", t) for i, t in enumerate(texts)] + [("c2", "x", "Timeout")]
    chats = spark.createDataFrame(rows, "client_id string, room_code string, closing_comment string")
    got = {(r.client_id, r.closing_comment): r.cluster_key for r in closing_comment_near_duplicates(chats).collect()}
    key = lambda t: got[("c1", t)]
    assert key("Customer issue resolved") == key("customer issue resolved.") == key("Customer  issue\nresolved")
    assert key("Timeout") == key("TIMEOUT ")
    assert key("Refund issued to card") == key("refund issued to the card")
    assert len({key("Timeout"), key("Solved"), key("Idle, closed"), key("Customer issue resolved")}) == 4
    assert got[("c2", "Timeout")] == "Timeout"
    assert len(got) == len(rows)
