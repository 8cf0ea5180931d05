"""Parse saved API responses into tables. A malformed response body never fails a job."""
