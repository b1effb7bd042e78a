"""End-to-end jobs that turn input data into tables or exports. All are safe to rerun."""
