"""Run external code in a child process so that a hang or crash does not affect the caller."""

from __future__ import annotations

import contextlib
import multiprocessing
import os
import resource
import signal
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from multiprocessing.connection import Connection, wait
from pathlib import Path
from typing import Any, NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONDED = "responded"
RAISED = "raised"
TIMED_OUT = "timed_out"
KILLED = "killed"

# A child terminates itself this long after its timeout, in case the parent task has died.
_GRACE_SECONDS = 5
_POLL_SECONDS = 0.04


class CallResult(NamedTuple):
    """The result of a call: its status (`ending`) and either a `response` or error details."""

    ending: str
    response: str | None = None
    error_type: str | None = None
    error_message: str | None = None
    duration_ms: int = 0


def call_isolated(
    function: Callable[[], str], seconds: float, max_bytes: int = 0
) -> CallResult:
    """Call `function` in a forked child process with a timeout of `seconds`.

    The child leads its own process group, which is killed afterwards regardless of the outcome, so
    neither the child nor its subprocesses are left running.

    A nonzero `max_bytes` limits how much memory the child can allocate beyond what it inherits. An
    out-of-memory error then affects only the child instead of getting the whole executor killed.
    """
    ((_, result),) = call_many_isolated([(None, function, max_bytes)], seconds)
    return result


def call_many_isolated(
    requests: Iterable[tuple[Any, Callable[[], str], int]],
    seconds: float,
    max_open: int = 1,
) -> Iterator[tuple[Any, CallResult]]:
    """Run each `(label, function, max_bytes)` like `call_isolated`, yielding `(label, result)`.

    Results are yielded in completion order. Calls run sequentially to avoid contention, but once a
    call has used no CPU time for `seconds / max_open`, the next one starts while the idle call runs
    on in the background until it finishes or times out. Idle detection works only on Linux and
    includes the call's subprocesses.
    """
    pending, children = iter(requests), {}
    try:
        while True:
            all_idle = all(
                child.idle_seconds >= seconds / max_open for child in children
            )
            if (
                all_idle
                and len(children) < max_open
                and (request := next(pending, None))
            ):
                label, function, max_bytes = request
                children[_ChildProcess(function, seconds, max_bytes)] = label
            if not children:
                return
            if not wait([child.inbox for child in children], _POLL_SECONDS):
                sleeping_groups = _get_sleeping_process_groups()
                for child in children:
                    child.observe(sleeping_groups)
            for child in list(children):
                if result := child.ending():
                    yield children.pop(child), child.end(result)
    finally:
        for child in children:
            child.end(CallResult(KILLED))


class _ChildProcess:
    """A forked process running a single call."""

    def __init__(
        self, function: Callable[[], str], seconds: float, max_bytes: int
    ) -> None:
        self._started = self._last_busy = time.monotonic()
        self._seconds = seconds
        self._ticks = None
        self.idle_seconds = 0.0
        context = multiprocessing.get_context("fork")
        self.inbox, outbox = context.Pipe(duplex=False)
        self._process = context.Process(
            target=_run_in_child, args=(function, outbox, seconds, max_bytes)
        )
        with outbox:
            self._process.start()

    def observe(self, sleeping_groups: dict[int, int]) -> None:
        """Update `idle_seconds` from the output of `_get_sleeping_process_groups`."""
        now = time.monotonic()
        ticks = sleeping_groups.get(self._process.pid)
        if ticks is None or ticks != self._ticks:
            self._last_busy = now
        self._ticks, self.idle_seconds = ticks, now - self._last_busy

    def ending(self) -> CallResult | None:
        """Return the call's result, or None if it is still running within its timeout."""
        is_past_deadline = time.monotonic() > self._started + self._seconds
        if is_past_deadline and self._process.exitcode == -signal.SIGALRM:
            return CallResult(TIMED_OUT)
        # A grandchild process may keep the pipe open, so EOF alone cannot detect the child's exit.
        if not self.inbox.poll() and self._process.is_alive():
            return CallResult(TIMED_OUT) if is_past_deadline else None
        try:
            return (
                CallResult(*self.inbox.recv())
                if self.inbox.poll()
                else CallResult(KILLED)
            )
        except (EOFError, OSError):
            return CallResult(KILLED)

    def end(self, result: CallResult) -> CallResult:
        """Kill the child's process group and return `result` with error details and duration."""
        process = self._process
        with self.inbox:
            process.kill()
            with contextlib.suppress(ProcessLookupError, PermissionError):
                os.killpg(process.pid, signal.SIGKILL)
            process.join()
        if result.ending == TIMED_OUT:
            message = f"no response within {self._seconds} seconds"
            result = CallResult(TIMED_OUT, None, "TimeoutError", message)
        elif result.ending == KILLED:
            message = f"the process ended with code {process.exitcode}"
            result = CallResult(KILLED, None, "ProcessDied", message)
        process.close()
        return result._replace(
            duration_ms=int((time.monotonic() - self._started) * 1000)
        )


def _get_sleeping_process_groups() -> dict[int, int]:
    """Return the total CPU ticks of each process group whose members are all sleeping."""
    ticks_by_pgid, active_pgids = {}, set()
    for proc_dir in Path("/proc").glob("[0-9]*"):
        with contextlib.suppress(OSError, ValueError):
            state, _, pgid, *fields = (
                (proc_dir / "stat").read_bytes().rpartition(b")")[2].split()
            )
            ticks_by_pgid[int(pgid)] = ticks_by_pgid.get(int(pgid), 0) + sum(
                map(int, fields[8:12])
            )
            if state in (b"R", b"D"):
                active_pgids.add(int(pgid))
    return {
        pgid: ticks for pgid, ticks in ticks_by_pgid.items() if pgid not in active_pgids
    }


def _limit_memory(additional_bytes: int) -> None:
    data_pages = int(Path("/proc/self/statm").read_text().split()[5])
    requested_limit = data_pages * resource.getpagesize() + additional_bytes
    current_limits = set(resource.getrlimit(resource.RLIMIT_DATA)) - {
        resource.RLIM_INFINITY
    }
    limit = min({requested_limit, *current_limits})
    resource.setrlimit(resource.RLIMIT_DATA, (limit, limit))


def _run_in_child(
    function: Callable[[], str], outbox: Connection, seconds: float, max_bytes: int
) -> None:
    os.setpgrp()
    signal.signal(signal.SIGALRM, signal.SIG_DFL)
    signal.setitimer(signal.ITIMER_REAL, seconds + _GRACE_SECONDS)
    try:
        if max_bytes:
            _limit_memory(max_bytes)
        # Output that is not encodable as UTF-8, such as a lone surrogate, also fails the call.
        result = RESPONDED, function().encode().decode()
    except BaseException as error:
        result = (
            RAISED,
            None,
            type(error).__name__,
            str(error).encode(errors="replace").decode(),
        )
    outbox.send(result)
