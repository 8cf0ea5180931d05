"""What the name of a monthly file, such as `green_tripdata_2021-01.csv`, says about its rows."""


def base_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def parent_name(path: str) -> str:
    """Extract the name of a file's parent directory."""
    return f"substring_index(substring_index({path}, '/', -2), '/', 1)"


def file_service(filename: str) -> str:
    """Extract the service name, `yellow` or `green`."""
    return f"substring_index({filename}, '_', 1)"


def file_month(filename: str) -> str:
    """Extract the month as `YYYY-MM`."""
    return f"substring({filename}, -11, 7)"
