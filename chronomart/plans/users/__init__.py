"""The user dimension: snapshots, slowly changing dimensions, master data and erasure."""
