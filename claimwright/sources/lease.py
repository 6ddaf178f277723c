"""Single-writer locking with expiring leases, so a crash cannot leave a permanent lock."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread
from uuid import uuid4

from pyspark.sql import SparkSession

from claimwright.errors import ConcurrentWriteError
from claimwright.sources.files import Location

LEASE_SECONDS = 60
_RENEWALS_PER_LEASE = 20


@contextmanager
def writer_lease(
    spark: SparkSession, folder: str, seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold an exclusive write lease on ``folder``, or raise if another writer is active.

    Each writer creates its own lease file, renews it with a heartbeat and polls any other lease files.
    A renewal means that the owner is active, while ``seconds`` without one means that it has died.
    After a crash, the next run waits for the stale lease to expire and needs no manual cleanup.
    """
    leases_dir = Location(spark, folder) / "_writers"
    lease_file = leases_dir / uuid4().hex
    app_id = spark.sparkContext.applicationId
    interval = seconds / _RENEWALS_PER_LEASE
    stop_event = Event()

    def renew_lease() -> None:
        while not stop_event.wait(interval):
            lease_file.write_text(app_id)

    def get_competing_leases() -> set[tuple[str, float]]:
        renewed_at = leases_dir.children()
        now = renewed_at.pop(lease_file.name)
        return {
            (name, mtime) for name, mtime in renewed_at.items() if now - mtime < seconds
        }

    heartbeat = Thread(target=renew_lease, daemon=True)
    lease_file.write_text(app_id)
    heartbeat.start()
    try:
        competing_leases = initial_leases = get_competing_leases()
        while competing_leases:
            time.sleep(interval)
            competing_leases = get_competing_leases()
            if competing_leases - initial_leases:
                raise ConcurrentWriteError(f"Another job is writing to {folder}")
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        lease_file.remove()
