"""Fault injection helpers that simulate a job crashing before a given table write."""

from contextlib import contextmanager

import pytest

from hoopline.sources.tables import Table


class InjectedFailure(Exception):
    def __init__(self) -> None:
        super().__init__("stopped by the test")


@contextmanager
def stopped_before_writing(table_name: str):
    """Inject a failure on the first write to ``table_name`` and assert that the block raises it."""

    def inject_failure(write_method):
        def write_or_fail(table, *args, **kwargs):
            if table.spec.name == table_name:
                raise InjectedFailure
            write_method(table, *args, **kwargs)

        return write_or_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=str(InjectedFailure())
    ):
        for method_name in ("replace", "overwrite", "append"):
            patch.setattr(
                Table, method_name, inject_failure(getattr(Table, method_name))
            )
        yield
