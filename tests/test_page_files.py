import json

from starsift.sources.page_files import INDEX_NAME, UNREAD_PAGE_FILES, import_pages
from starsift.tables import SNAPSHOTS
from tests.support.compare import values


def test_quarantines_bad_files_and_imports_valid_files_unchanged(
    warehouse_with, tmp_path
):
    capture_dir = tmp_path / "capture [1]"
    (capture_dir / "day").mkdir(parents=True)
    pages = {"day/_a.html.gz": "\ufeff<p>и\u0306\r\n", "empty.html": ""}
    for name, html in (
        pages | {"unlisted.html": "ignored", "../outside.html": "private"}
    ).items():
        (capture_dir / name).write_bytes(html.encode())
    file_names = [*pages, "lost.html", None, "day", "../outside.html"]
    entries = [
        json.dumps({"snapshot_id": id, "file": name})
        for id, name in enumerate(file_names)
    ]
    (capture_dir / INDEX_NAME).write_text("\n".join(entries * 2))
    warehouse = warehouse_with()

    imported_df = import_pages(warehouse, str(capture_dir))

    statuses = list(
        enumerate(["read", "read", "missing", "missing", "unreadable", "unreadable"])
    )
    assert values(imported_df, "snapshot_id", "status") == statuses
    assert (
        values(
            warehouse.read(UNREAD_PAGE_FILES).filter("reason != ''"),
            "snapshot_id",
            "status",
        )
        == statuses[2:]
    )
    assert values(warehouse.read(SNAPSHOTS), "snapshot_id", "html") == list(
        enumerate([*pages.values()] + [None] * 4)
    )
