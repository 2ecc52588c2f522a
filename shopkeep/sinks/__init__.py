"""Writers: published files and table loads."""
