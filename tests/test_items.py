"""Landed video items: rejects, first copies, unreadable pages, counts and batches."""

import datetime as dt

from channel_analytics.operators import items as I
from channel_analytics.operators import quality as Q
from channel_analytics.sources import landed
from tests.pages import T0, page, pages_df, runs_df, video

RUN = "UCtest@20260101T120000Z"
RUN2 = "UCtest@20260201T120000Z"


def _runs(spark):
    return runs_df(spark, [(RUN, "UCtest", T0, T0 + dt.timedelta(seconds=60)), (RUN2, "UCtest", T0, None)])


def _fixture_pages(spark):
    p0 = [
        video("v1", views="20000", likes="900", comments=None,
              thumbs={"high": {"url": "https://example.com/1/high.jpg"}}),
        video("v2", views="n/a"),
        video("v3", views="12.5"),
        {"id": "v4", "statistics": "oops"},
        video(None),
        video("v6", published="06/07/2024 20:46"),
        {"id": "v7"},
        video("v8", views=""),
    ]
    p1 = [video("v1", views="20001"), video("v9", title=None, duration="junk")]
    return [
        page(RUN, 0, p0),
        page(RUN, 0, p0, landed=T0 + dt.timedelta(days=2)),
        page(RUN, 1, p1),
        page(RUN2, 0, [video("w1")]),
        page(RUN2, 1, body='{"items": [{"id": "w2", "snip'),
    ]


def test_rejected_reasons(spark):
    vp = pages_df(spark, _fixture_pages(spark))
    got = {(r.page_no, r.item_pos): (r.video_id, r.reason) for r in I.rejected_video_items(vp).collect()}
    assert got == {
        (0, 1): ("v2", "bad_counter"),
        (0, 2): ("v3", "bad_counter"),
        (0, 3): ("v4", "bad_statistics"),
        (0, 4): (None, "missing_id"),
        (0, 5): ("v6", "bad_published_at"),
        (0, 7): ("v8", "bad_counter"),
    }


def test_normalize_first_copy_and_defaults(spark):
    vp = pages_df(spark, _fixture_pages(spark))
    rows = {r.video_id: r for r in I.normalize_video_pages(vp, _runs(spark)).collect()}
    assert set(rows) == {"v1", "v7", "v9"}
    v1 = rows["v1"]
    assert (v1.views, v1.likes, v1.comments) == (20000, 900, 0)
    assert (v1.duration_seconds, v1.duration_text) == (3723, "1:02:03")
    assert v1.thumbnail_url == "https://example.com/1/high.jpg"
    assert v1.published_at == dt.datetime(2024, 3, 1, 1, 2, 3) and v1.published_date == dt.date(2024, 3, 1)
    assert v1.collected_at == T0
    v7 = rows["v7"]
    assert (v7.title, v7.views, v7.likes, v7.comments) == ("Sem título", 0, 0, 0)
    assert (v7.published_at, v7.duration_iso, v7.duration_seconds) == (None, "PT0S", 0)
    assert v7.thumbnail_url == "https://img.youtube.com/vi/v7/hqdefault.jpg"
    assert (rows["v9"].title, rows["v9"].duration_seconds) == ("Sem título", 0)


def test_dedupe_counts_copies_over_distinct_pages(spark):
    vp = pages_df(spark, _fixture_pages(spark))
    got = {(r.run_id, r.video_id): (r.page_no, r.item_pos, r.copies) for r in I.dedupe_videos(vp).collect()}
    assert got[(RUN, "v1")] == (0, 0, 2)
    assert got[(RUN, "v9")] == (1, 1, 1)
    assert (RUN2, "w2") not in got


def test_validate_landed_runs(spark):
    vp = pages_df(spark, _fixture_pages(spark))
    channel = [
        page(RUN, 0, body='{"items": [{"id": "UCtest", "snippet": {"title": "T"}, "statistics": {}}]}'),
        page(RUN2, 0, body='{"items": []}'),
    ]
    playlist = [page(RUN, 0, body='{"items": [{"contentDetails": {"videoId": "v1"}}, {"contentDetails": {"videoId": "v1"}}]}')]
    got = {r.run_id: r for r in Q.validate_landed_runs(pages_df(spark, channel), pages_df(spark, playlist), vp).collect()}
    ok = got[RUN]
    assert (ok.found, ok.unreadable_pages, ok.listed, ok.returned, ok.rejected, ok.saved, ok.status) == (
        True, 0, 2, 10, 6, 3, "ok"
    )
    assert ok.returned == ok.rejected + ok.duplicates + ok.saved
    assert (got[RUN2].found, got[RUN2].status, got[RUN2].unreadable_pages) == (False, "not_found", 1)


def test_scan_channels_found_and_hidden_subscribers(spark):
    rows = [
        page("r1", 0, body='{"items": [{"id": "c", "snippet": {"title": " Canal, \\"x\\" "}, "statistics": {"hiddenSubscriberCount": true}, "contentDetails": {"relatedPlaylists": {"uploads": "UUc"}}}]}'),
        page("r2", 0, body='{"items": [{"id": "c", "snippet": {"title": "C"}, "statistics": {"subscriberCount": "12.5"}}]}'),
        page("r3", 0, body='{"items": []}'),
        page("r4", 0, body='{"items": [{"id": "c", "statistics": {"subscriberCount": "42"}}]}'),
    ]
    got = {r.run_id: r for r in landed.scan_channels(pages_df(spark, rows)).collect()}
    assert (got["r1"].title, got["r1"].subscribers, got["r1"].uploads_playlist_id, got["r1"].found) == (
        ' Canal, "x" ', None, "UUc", True
    )
    assert got["r2"].subscribers is None
    assert (got["r3"].found, got["r3"].title) == (False, None)
    assert got["r4"].subscribers == 42


def test_batches_of_fifty(spark):
    ids = [f"id{i:05d}" for i in range(4380)]
    rows = []
    for p in range(0, len(ids), 50):
        items = ",".join(f'{{"contentDetails": {{"videoId": "{v}"}}}}' for v in ids[p:p + 50])
        rows.append(page("run", p // 50 * 3, body=f'{{"items": [{items}]}}'))
    batches = I.batch_video_ids(pages_df(spark, rows)).orderBy("batch_no").collect()
    assert len(batches) == 88 and batches[-1].n_ids == 30
    assert ",".join(b.ids for b in batches).split(",") == ids


def test_unreturned_ids(spark):
    playlist = [page(RUN, 0, body='{"items": [{"contentDetails": {"videoId": "v1"}}, {"contentDetails": {"videoId": "gone"}}, {"contentDetails": {"videoId": "gone"}}]}')]
    vp = pages_df(spark, [page(RUN, 0, [video("v1")])])
    got = [(r.video_id, r.times_listed) for r in I.unreturned_video_ids(pages_df(spark, playlist), vp).collect()]
    assert got == [("gone", 2)]
