"""Shared DataFrame operators. All of them tolerate skew, even when one key holds most rows."""
