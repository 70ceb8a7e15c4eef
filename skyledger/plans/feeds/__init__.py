"""The two position feeds: loading them, conforming them and auditing their quality."""
