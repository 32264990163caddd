"""Jobs over a folder of raw tables: one entry point per named query, plus the
multi-step load, export and report jobs they build on."""
