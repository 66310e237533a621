"""Mail archives, corrected sales and the union of two ledgers, on made-up mail, sales and names."""

from bazaar.operators.archive import archive_mail, archived_mail
from bazaar.operators.ingest import load_mail
from bazaar.sources.store import LedgerStore
from tests.test_lasting_ledger import DAY, ledger, listing, mail

SALES = "id long, sale_date timestamp_ntz, vendor string, item string"


def test_archive_keeps_each_file_once_and_loads_like_the_folder(spark, ledger, tmp_path):
    files = [("/a.mail", mail("m1", DAY(2024, 3, 1))), ("/copy.mail", mail("m1", DAY(2024, 3, 1))), ("/bad.mail", b"\xff\x00no mail"), ("/x.txt", b"note")]
    folder = listing(spark, files + [("/new.MAIL", mail("m2", DAY(2024, 5, 1), customer="Jo"))])
    folder = folder.selectExpr("file_path", "IF(file_path = '/new.MAIL', 1714521600, NULLIF(file_mtime, 102)) AS file_mtime", "content")
    store = LedgerStore(spark, str(tmp_path / "archive"))
    first = {r.month: tuple(r)[1:] for r in archive_mail(store, folder.filter("file_path <> '/new.MAIL'")).collect()}
    size = len(files[0][1])
    assert first == {"1970-01": (2, 2, 2 * size), "undated": (1, 1, 9)}
    assert {r.month: (r.added, r.files) for r in archive_mail(store, folder).collect()} == {"1970-01": (0, 2), "undated": (0, 1), "2024-05": (1, 1)}
    assert sum(r.added for r in archive_mail(store, folder).collect()) == 0
    kept = {r.file_path: (r.file_mtime, bytes(r.content)) for r in archived_mail(store).collect()}
    assert kept == {r.file_path: (r.file_mtime, bytes(r.content)) for r in folder.collect() if r.file_path != "/x.txt"}
    loaded = []
    for source in (folder, archived_mail(store)):
        target = ledger()
        load_mail(target, source, "Q")
        loaded.append(sorted(tuple(r) for r in target.read("shop_sales").select("sale_date", "item", "amount", "source_key").collect()))
    assert loaded[0] == loaded[1] and len(loaded[0]) == 2
