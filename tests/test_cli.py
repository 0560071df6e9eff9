"""The command line lists every job."""

from __future__ import annotations

from cargaflow.__main__ import main


def test_list_names_the_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    for name in ("ledger_update_run", "status_refresh_run", "upsert_stock", "ledger_export", "audit_sheet_log"):
        assert name in names
