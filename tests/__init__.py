"""Tests for the tradetape library."""
