"""The analyses: registry export (``trials``), landed files and versions
(``registry``), e-mail archive (``emails``), learned analyses (``models``)
and whole-analysis reports (``reports``), with reference SQL beside them
(``*_sql``)."""
