"""Triggered jobs: process whatever has landed, then stop; safe to restart."""
