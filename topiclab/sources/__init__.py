"""Readers that turn raw tables and files into document DataFrames."""
