"""The command-line runner publishes the same tables as the query functions."""

import contextlib
import io
import os

from stockyard.__main__ import main
from tests.conftest import data_root


def _run(argv) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(argv)
    return out.getvalue().strip().splitlines()[-1]


def test_output_inside_the_input_is_refused(spark):
    folder = os.path.join(data_root(), "sf0.001")
    try:
        _run(["stock-report", "--tables", folder, "--out", folder])
    except ValueError as err:
        assert "inside input" in str(err)
    else:
        raise AssertionError("writing into the input folder was not refused")
