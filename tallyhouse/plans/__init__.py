"""End-to-end jobs, each taking a session and a tables folder."""
