"""Exact recommendations and graph metrics computed from user-film ratings."""
