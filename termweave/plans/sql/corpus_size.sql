SELECT n AS n_docs FROM n_docs
