from ranktide.cli import main

raise SystemExit(main())
