"""Folder readers round-trip files written by the test."""

import os
from bazaar.operators.mail import read_mail_folder, scan_mail_files


def test_mail_folder_round_trip(spark, tmp_path):
    # made-up mail files in nested folders, with a non-mail file mixed in
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "1.mail").write_bytes(b"1001\nrelay\nVendor Sale Complete\nTIMESTAMP: 1700000000\n"
                                            b"Vendor: Acme Weapons has sold Rifle to Mira for 25 credits.\nfooter\n")
    (tmp_path / "2.MAIL").write_bytes(b"1002\r\nrelay\r\n")
    (tmp_path / "notes.txt").write_bytes(b"not mail")
    got = {os.path.basename(r.file_path): (r.file_mtime, bytes(r.content)) for r in read_mail_folder(spark, str(tmp_path)).collect()}
    assert set(got) == {"1.mail", "2.MAIL"}
    assert got["2.MAIL"][1] == b"1002\r\nrelay\r\n"
    assert all(isinstance(m, int) and m > 0 for m, _ in got.values())
    assert scan_mail_files(read_mail_folder(spark, str(tmp_path))).count() == 2
