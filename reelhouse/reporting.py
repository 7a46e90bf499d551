"""What jobs tell the person who runs them."""


def report(message: str, *values: object) -> None:
    """Print a part of a job's report: a schema, a count or sample rows."""
    print(message % values if values else message, flush=True)
