"""Fact pipelines that turn raw events into clean tables, funnels, cubes and business metrics."""
