-- The squared distance from point to each of centres.
[list_sum([(point[axis] - centre[axis]) ** 2 FOR axis IN [1, 2, 3, 4]]) FOR centre IN centres]
