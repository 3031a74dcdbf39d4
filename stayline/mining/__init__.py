"""Pattern mining over diagnosis codes, stays and patient keys."""
