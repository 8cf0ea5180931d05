"""Lease-based locking on shared storage.

The lease holder periodically renews a lock file. If the job is killed, renewals stop and the lease
expires, so stale locks need no manual cleanup.
"""

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from meterhouse.storage import Storage

log = logging.getLogger(__name__)

LEASE_SECONDS = 60


def _acquire(storage: Storage, folder: str) -> str:
    while True:
        lock_path = storage.new_draft(folder)
        storage.touch(lock_path)
        mtimes = storage.modification_times(folder)
        now = mtimes.pop(lock_path.rpartition("/")[2])
        if all(now - mtime > LEASE_SECONDS for mtime in mtimes.values()):
            return lock_path
        storage.discard(lock_path)
        log.info("waiting for the job that holds %s", folder)
        time.sleep(random.uniform(0, LEASE_SECONDS / 4))


@contextmanager
def lease(storage: Storage, folder: str) -> Iterator[None]:
    """Block until the lease in `folder` is acquired, and hold it until the context exits."""
    lock_path = _acquire(storage, folder)
    released = threading.Event()

    def renew() -> None:
        while not released.wait(LEASE_SECONDS / 4):
            storage.touch(lock_path)

    heartbeat_thread = threading.Thread(target=renew, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        storage.discard(lock_path)
