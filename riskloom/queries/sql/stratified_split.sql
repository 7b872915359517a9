SELECT * EXCLUDE fold_no FROM ({{stratified_folds}})
