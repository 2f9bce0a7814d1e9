"""What every job needs from its cluster: the session, shared files, scratch space and table sizes."""
